"""Read source tables from Parquet or Latin-1 CSV, always using their declared schemas."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from staycourse.errors import SchemaMismatchError
from staycourse.sources.files import HadoopFileSystem
from staycourse.sources.schemas import EXTRACTS, SourceTable

# Added by the nightly load, so missing from direct exports.
_LOAD_TIMESTAMP_COLUMN = "loaded_at"


def create_csv_reader(
    spark: SparkSession, encoding: str = "ISO-8859-1"
) -> DataFrameReader:
    """Create a CSV reader that validates each file's header and fails on rows with the wrong number of fields."""
    return spark.read.options(
        header=True, encoding=encoding, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def resolve_source_path(spark: SparkSession, folder: str, source: SourceTable) -> str:
    """Return the path of a source table in ``folder``, preferring Parquet to CSV."""
    fs = HadoopFileSystem(spark, folder)
    for name in (
        f"{source.name}.parquet",
        f"{source.name}.csv",
        f"{source.export_name or source.name}.csv",
    ):
        if fs.exists(f"{folder}/{name}"):
            return f"{folder}/{name}"
    raise FileNotFoundError(f"{folder} holds no Parquet or CSV copy of {source.name}")


def _require_columns(source: SourceTable, actual_columns: list[str]) -> None:
    expected_columns = list(source.columns)
    if actual_columns not in (
        expected_columns,
        [column for column in expected_columns if column != _LOAD_TIMESTAMP_COLUMN],
    ):
        raise SchemaMismatchError(
            f"{source.name} has the columns {actual_columns}, but {expected_columns} are declared"
        )


def _read_csv(spark: SparkSession, path: str, source: SourceTable) -> DataFrame:
    raw_df = create_csv_reader(spark).csv(path)
    actual_columns = [
        source.export_date if name == "date" and source.export_date else name
        for name in raw_df.columns
    ]
    _require_columns(source, actual_columns)
    raw_df = raw_df.toDF(*actual_columns)
    if source in EXTRACTS:
        # Keep extracts as strings, including empty cells, so later casting can quarantine bad values instead of failing.
        return raw_df.fillna("")

    def cast_sql(column: str, data_type: str) -> str:
        value_sql = column if column in actual_columns else "NULL"
        return (
            value_sql
            if data_type == "string"
            else f"CAST(nullif({value_sql}, '?') AS {data_type})"
        )

    return raw_df.selectExpr(
        *(
            f"{cast_sql(column, data_type)} AS {column}"
            for column, data_type in source.columns.items()
        )
    )


def read_source(
    spark: SparkSession, folder: str, source: SourceTable, *, verify: bool = False
) -> DataFrame:
    """Read a raw source table. Column names are always validated for CSV, and for Parquet only if ``verify`` is set."""
    path = resolve_source_path(spark, folder, source)
    if path.endswith(".csv"):
        return _read_csv(spark, path, source)
    if verify:
        _require_columns(source, spark.read.parquet(path).columns)
    return spark.read.schema(source.ddl).parquet(path)
