"""Test helpers for comparing results, running reference SQL and computing shared metrics by brute force."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from staycourse.modelling.scoring import RiskModel, margins_to_risk
from staycourse.preparation.privacy import NEXT_SALT_ENV_VAR, SALT_ENV_VAR
from staycourse.queries.statements import build_statement

# Dummy salts for testing only.
SALTS = {
    SALT_ENV_VAR: "made-up-salt-of-this-cycle",
    NEXT_SALT_ENV_VAR: "made-up-salt-of-the-next-cycle",
}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_duckdb_query(
    sql: str, data_dir: str, expected_columns: Sequence[str] | None = None
) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        assert expected_columns is None or result.columns == list(
            expected_columns
        ), result.columns
        return result.fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [round(value, 8) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} were expected"


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_same_rows(
        result_df.collect(),
        run_duckdb_query(build_statement(query_name), data_dir, result_df.columns),
    )


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels, dtype=bool)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def make_df_from_records(spark: SparkSession, *records: dict) -> DataFrame:
    """Create a small DataFrame with its schema inferred from the records."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))


def predict_risk_scores(model: RiskModel, features: pd.DataFrame) -> np.ndarray:
    """Compute a model's risk scores locally, without Spark."""
    encoded = features.assign(
        code_module=pd.Index(model.modules).get_indexer(features["code_module"])
    )
    return margins_to_risk(
        model,
        model.margins({name: encoded[name].to_numpy(float) for name in model.inputs}),
    )


def write_cohort(output_dir: Path, records: Sequence[dict]) -> str:
    pd.DataFrame(records).to_csv(output_dir / "cohort.csv", index=False)
    return str(output_dir / "cohort.csv")


def make_data_dir(
    output_dir: Path, base_dir: str | None = None, **tables: DataFrame
) -> str:
    """Create a data directory with the given tables, symlinking any remaining tables from ``base_dir``."""
    output_dir.mkdir(exist_ok=True)
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    for path in Path(base_dir).glob("*.parquet") if base_dir else ():
        if path.stem not in tables:
            (output_dir / path.name).symlink_to(path)
    return str(output_dir)
