"""Joins against lookup tables whose size is checked, not assumed.

Broadcasting a lookup table takes a skewed key (a hot destination, the
crawler account) off the shuffle entirely, but a broadcast must fit in every
executor. The lookup side is counted first (one small aggregate) and
broadcast only under ``max_rows``; above that the join is left to Spark's
shuffled strategies, where adaptive execution splits skewed partitions in
batch queries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000


def join_lookup(big: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner",
                max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``lookup``, broadcasting ``lookup`` only when it has
    at most ``max_rows`` rows. Counting evaluates ``lookup``, so pass a
    materialised table (cached or checkpointed) when it is costly to build."""
    if lookup.count() <= max_rows:
        return big.join(F.broadcast(lookup), on, how)
    return big.join(lookup, on, how)


def spread_lookup(rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], spread_by: str | Sequence[str],
                  how: str = "inner", salts: int = 256) -> DataFrame:
    """Give each row the columns that ``lookup`` has for its key, once per key.

    The rows of one key are dealt out over ``salts`` groups by a hash of
    ``spread_by``, and the lookup row goes once to every group that exists, so
    no task gets all rows of a hot key whatever Spark's skew settings are.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(*([spread_by] if isinstance(spread_by, str) else spread_by)), F.lit(salts)))
    entries = dealt.select(*keys, "_salt").distinct().join(lookup, keys)
    return dealt.join(entries, [*keys, "_salt"], how).drop("_salt")
