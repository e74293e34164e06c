import csv
import io
import random
from datetime import UTC, datetime

from staycourse.functions.text import split_csv_fields, split_csv_records
from staycourse.preparation.deliveries import (
    get_accepted_rows,
    summarise_file_statuses,
    parse_lines,
)
from staycourse.runtime import create_local_df
from staycourse.sources.schemas import REGISTRATIONS


def parse_csv_records(spark, texts):
    fields_expr = (
        f"transform({split_csv_records('text')}, line -> {split_csv_fields('line')})"
    )
    return [
        row[0]
        for row in create_local_df(spark, zip(texts), "text string")
        .selectExpr(fields_expr)
        .collect()
    ]


def test_csv_writer_output_round_trips(spark):
    rng, tables, texts = random.Random(0), [], []
    for _ in range(200):
        cells = [
            "".join(rng.choices('aé ,"\n\r', k=rng.randrange(5))) for _ in range(12)
        ]
        tables.append([cells[start : start + 3] for start in range(0, 12, 3)])
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(tables[-1])
        texts.append(buffer.getvalue())
    assert parse_csv_records(spark, texts) == tables


def test_handles_unbalanced_quotes_empty_lines_and_wide_records(spark):
    # The malformed inputs are synthetic.
    cases = {
        '"a,b\n"c",d': [['"a', "b"], ["c", "d"]],
        'a"b\nc"': [['a"b'], ['c"']],
        '\r\n"a"\r\n\n\nb\rc': [["a"], ["b\rc"]],
        '"a",' * 20_000: [["a"] * 20_000 + [""]],
        "": [],
        None: None,
    }
    assert parse_csv_records(spark, cases) == list(cases.values())


def test_loads_delivery_with_newline_in_quoted_field(spark):
    text = (
        ",".join(REGISTRATIONS.columns)
        + '\r\n"A\r\nA",2024B,1,-5,?\r\nBBB,2024B,2,3,4\r\n'
    )
    delivery = (
        1,
        datetime(2025, 1, 1, tzinfo=UTC),
        REGISTRATIONS.name,
        text.encode("latin-1"),
    )
    schema = (
        "file_id long, delivered_at timestamp, source_table string, file_bytes binary"
    )
    lines_df = parse_lines(create_local_df(spark, [delivery], schema))
    assert summarise_file_statuses(lines_df).collect() == [
        (1, REGISTRATIONS.name, "accepted", 2, 1)
    ]
    modules_df = get_accepted_rows(lines_df, REGISTRATIONS).select(
        "line_no", "code_module"
    )
    assert sorted(modules_df.collect()) == [(2, "A\r\nA"), (3, "BBB")]
