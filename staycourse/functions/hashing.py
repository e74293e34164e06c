"""Hash functions, and deterministic random numbers that are stable across task retries."""

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from staycourse.runtime import create_local_df

_BLOCK_BYTES = 64
# The inner and outer padding bytes of HMAC (RFC 2104).
_PADS = (0x36, 0x5C)


def hmac_sha256(spark: SparkSession, message: str, key: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA256 of a string expression.

    The key is passed as a scalar subquery rather than a literal to keep it out of query plans and event logs.
    """
    key_block = (
        hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    ).ljust(_BLOCK_BYTES, b"\0")
    padded_keys = [bytes(byte ^ pad for byte in key_block) for pad in _PADS]
    pads = create_local_df(spark, [(padded_keys,)], "pads array<binary>").scalar()
    inner_hash = F.sha2(F.concat(pads[0], F.expr(f"binary({message})")), 256)
    return F.sha2(F.concat(pads[1], F.unhex(inner_hash)), 256)


def row_hash(columns: Iterable[str]) -> str:
    """Return SQL for a 64-bit hash of the columns. Null indicators are included because xxhash64 skips nulls."""
    return (
        "xxhash64("
        + ", ".join(["0", *(f"`{column}` IS NULL, `{column}`" for column in columns)])
        + ")"
    )


def uniform(*key_exprs: str, seed: int) -> str:
    """Return SQL for a uniform value in [0, 1) that depends only on the seed and the given expressions."""
    return f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(key_exprs)}), 11) / {2**53}D)"
