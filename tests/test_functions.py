import csv
import hmac
import io
import math
import random

import numpy as np
import pytest

from staycourse.errors import PrivacyViolationError
from staycourse.functions.hashing import uniform
from staycourse.functions.sql import literal
from staycourse.functions.statistics import chi_square_tail
from staycourse.functions.text import split_csv_fields, format_decimal
from staycourse.preparation.privacy import pseudonymise
from staycourse.runtime import create_local_df


def evaluate_expression(spark, sql, schema, rows):
    return [
        row[0] for row in create_local_df(spark, rows, schema).selectExpr(sql).collect()
    ]


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "é\n",
        "",
        0.1,
        1e-300,
        math.inf,
        -3,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_split_csv_fields_matches_csv_module(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"é?', k=rng.randrange(4))) for _ in range(4)]
        for _ in range(500)
    ]
    rows.append(["x," * 20_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    assert (
        evaluate_expression(
            spark,
            split_csv_fields("line"),
            "line string",
            zip(buffer.getvalue().splitlines()),
        )
        == rows
    )


def test_format_decimal_uses_shortest_form_without_exponent(spark):
    rng = random.Random(2)
    numbers = [round(rng.uniform(-400, 200), rng.randrange(17)) for _ in range(5_000)]
    numbers += [0.0, 0.002, 0.001, 0.0001, -0.00012, 1e-12, 100.0]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert (
        evaluate_expression(spark, format_decimal("x"), "x double", zip(numbers))
        == expected
    )


def test_chi_square_tail_matches_closed_forms(spark):
    def compute_expected_tail(x, dof):
        if dof <= 2:
            return math.erfc(math.sqrt(x / 2)) if dof == 1 else math.exp(-x / 2)
        return compute_expected_tail(x, dof - 2) + math.exp(
            (dof / 2 - 1) * math.log(x / 2) - x / 2 - math.lgamma(dof / 2)
        )

    cases = [
        (x, k)
        for k in (1, 2, 3, 9, 10, 401)
        for x in (1e-9, 0.5, 3.841, 18.3, 70.0, 420.0, 1e7)
    ]
    actual = evaluate_expression(
        spark,
        chi_square_tail("x", "k"),
        "x double, k int",
        [*cases, (0.0, 3), (None, 0)],
    )
    assert actual[:-1] == pytest.approx(
        [*(compute_expected_tail(*case) for case in cases), 1.0], abs=1e-10
    )
    assert actual[-1] is None


# These are dummy salts for testing; the last one exceeds the hash block size.
@pytest.mark.parametrize(
    "salt", ["sixteen-chars-ok", "sel-très-secret-à-tester", "long" * 20]
)
def test_pseudonyms_are_truncated_hmacs(spark, salt):
    ids = [0, -7, 7_000_000_001]
    pseudonymised_df = pseudonymise(
        create_local_df(spark, zip(ids), "id_student bigint"), salt
    )
    expected = [
        hmac.new(salt.encode(), str(id_).encode(), "sha256").hexdigest()[:16]
        for id_ in ids
    ]
    assert [tuple(row) for row in pseudonymised_df.collect()] == list(zip(expected))


@pytest.mark.parametrize("salt", [None, "", "fifteen-chars-x"])
def test_pseudonymise_rejects_weak_salt(spark, salt):
    with pytest.raises(PrivacyViolationError):
        pseudonymise(spark.range(1).toDF("id_student"), salt)


def test_uniform_samples_are_evenly_distributed_and_uncorrelated(spark):
    samples = (
        spark.range(20_000)
        .selectExpr(uniform("id", seed=1), uniform("id", seed=2))
        .toPandas()
        .to_numpy()
    )
    assert 0 <= samples.min() and samples.max() < 1
    assert np.histogram(samples, 4)[0] / samples.size == pytest.approx(0.25, abs=0.01)
    assert abs(np.corrcoef(samples.T)[0, 1]) < 0.03
