"""Content fingerprints that ignore row order and file layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from staycourse.functions.hashing import row_hash
from staycourse.functions.sql import literal
from staycourse.operators.frames import summarise, union_all

_LANE_BITS = 16


def fingerprint_sql(columns: Sequence[str], condition: str = "true") -> str:
    """Return a SQL aggregate that computes a 64-character hex digest of the multiset of rows matching ``condition``.

    Row hashes are summed rather than XORed, so duplicate rows don't cancel out. They are summed in 16-bit lanes,
    which overflow only beyond 10^14 rows.
    """
    hash_sql = f"if({condition}, {row_hash(columns)}, NULL)"
    lane_sums = ", ".join(
        f"string(sum(shiftrightunsigned({hash_sql}, {shift}) & {2**_LANE_BITS - 1}))"
        for shift in range(0, 64, _LANE_BITS)
    )
    return f"sha2(concat_ws(':', {literal(','.join(columns))}, string(count_if({condition})), {lane_sums}), 256)"


def compute_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, column count and fingerprint."""
    return union_all(
        summarise(
            table,
            [],
            table_name=literal(name),
            n_rows="count(*)",
            n_columns=str(len(table.columns)),
            fingerprint=fingerprint_sql(table.columns),
        )
        for name, table in tables.items()
    )
