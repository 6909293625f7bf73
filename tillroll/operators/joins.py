"""Join helpers that broadcast a side only behind a measured size bound.

A broadcast table is copied to every executor, so it must be small whatever
the scale. The helpers here count the rows of the side to broadcast (or of a
table known to be at least as large), estimate its bytes from the schema, and
broadcast only under a budget; beyond it they fall back to a shuffle join, where
adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

# Broadcast budget in estimated bytes of the broadcast side. Executors hold the
# whole table in memory, so this stays well below executor memory. A session
# can set its own budget with the BUDGET_SETTING key.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
BUDGET_SETTING = "tillroll.broadcast.maxBytes"


def broadcast_budget(df: DataFrame, budget_bytes: int | None = None) -> int:
    """The explicit budget, else the session's setting, else the default."""
    if budget_bytes is not None:
        return budget_bytes
    value = df.sparkSession.conf.get(BUDGET_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES

# Assumed width of a string column: ids and brands here are capped at 100 chars.
_STRING_BYTES = 64


def estimated_row_bytes(df: DataFrame) -> int:
    total = 16
    for field in df.schema.fields:
        dtype = field.dataType
        if isinstance(dtype, (StringType, BinaryType)):
            total += _STRING_BYTES
        elif isinstance(dtype, (ArrayType, MapType, StructType)):
            total += 256
        elif isinstance(dtype, DecimalType):
            total += 8 if dtype.precision <= 18 else 16
        elif isinstance(dtype, (BooleanType, ByteType)):
            total += 1
        elif isinstance(dtype, (IntegerType, DateType, ShortType, FloatType)):
            total += 4
        else:
            total += 8
    return total


def fits_broadcast(
    df: DataFrame,
    bound: DataFrame | None = None,
    budget_bytes: int | None = None,
) -> bool:
    """True when ``df`` is proven small enough to broadcast.

    ``bound`` is a DataFrame with at least as many rows as ``df`` that is
    cheaper to count, such as the Parquet table an aggregate is computed from
    (a Parquet row count reads only file footers).
    """
    row_bytes = estimated_row_bytes(df)
    max_rows = max(broadcast_budget(df, budget_bytes) // row_bytes, 1)
    return (bound if bound is not None else df).count() <= max_rows


def maybe_broadcast(
    df: DataFrame,
    bound: DataFrame | None = None,
    budget_bytes: int | None = None,
) -> DataFrame:
    """``broadcast(df)`` when it fits the budget, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, bound, budget_bytes) else df


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str] | tuple[str, ...],
    how: str = "left",
    bound: DataFrame | None = None,
    budget_bytes: int | None = None,
) -> DataFrame:
    """Join a lookup table, broadcasting it only when its size is proven small."""
    return left.join(maybe_broadcast(right, bound, budget_bytes), list(on), how)


def match_history(
    lines: DataFrame,
    history_keys: DataFrame,
    key: list[str] | tuple[str, ...],
    how: str = "left_anti",
    candidate_keys: DataFrame | None = None,
    budget_bytes: int | None = None,
) -> DataFrame:
    """Semi or anti join of ``lines`` against the keys of a large history table.

    When the candidate keys (``candidate_keys``, a superset of the keys of
    ``lines``; ``lines`` itself by default) fit the broadcast budget, the
    history is first semi-joined against them with a broadcast hash join. That
    scans only the key columns of the history and shuffles none of it; the
    distinct history keys that collide (at most one per candidate) are then
    broadcast into the final join. More candidates travel as 64-bit hashes of
    their keys, which take a fraction of the room: only history rows whose hash
    is among them are shuffled to the real comparison. Beyond that both sides
    are shuffled on the key, and adaptive execution splits skewed partitions.
    """
    key = list(key)
    history = history_keys.select(*key)
    candidates = (candidate_keys if candidate_keys is not None else lines).select(*key)
    if fits_broadcast(candidates, budget_bytes=budget_bytes):
        # Distinct, so the broadcast holds at most one row per candidate key
        # even when the history repeats a key.
        hits = history.join(F.broadcast(candidates), key, "left_semi").distinct()
        return lines.join(F.broadcast(hits), key, how)
    hashes = candidates.select(F.xxhash64(*key).alias("_key_hash")).distinct()
    if fits_broadcast(hashes, candidates, budget_bytes):
        hashed = history.withColumn("_key_hash", F.xxhash64(*key))
        history = hashed.join(F.broadcast(hashes), "_key_hash", "left_semi").drop("_key_hash")
    return lines.join(history, key, how)


def anti_join_history(
    lines: DataFrame,
    history_keys: DataFrame,
    key: list[str] | tuple[str, ...],
    candidate_keys: DataFrame | None = None,
    budget_bytes: int | None = None,
) -> DataFrame:
    """Rows of ``lines`` whose key does not occur in the history (see match_history)."""
    return match_history(lines, history_keys, key, "left_anti", candidate_keys, budget_bytes)
