"""Frequent items in one pass with bounded memory (Misra-Gries summaries).

Each task folds its rows, one Arrow batch at a time, into a summary of at
most ``k`` counters; summaries are merged by adding counters and subtracting
the (k+1)-th largest (Agarwal et al., "Mergeable summaries", 2012). Every
subtraction is recorded, so for each key the true count lies in
``[estimate, estimate + D]`` where ``D``, the total subtracted, is at most
``n / (k + 1)``. Only at most ``k`` rows per task are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer import session


def _shrink(keys: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    if len(keys) <= k:
        return keys, counts, 0
    cut = int(np.partition(counts, len(counts) - k - 1)[len(counts) - k - 1])
    counts = counts - cut
    keep = counts > 0
    return keys[keep], counts[keep], cut


def _summarise(column: str, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros(0, dtype=np.int64)
        counts = np.zeros(0, dtype=np.int64)
        dropped = 0
        rows = 0
        for batch in batches:
            col = batch.column(column)
            rows += len(col)
            values = col.drop_null().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(values) == 0:
                continue
            bk, bc = np.unique(values, return_counts=True)
            uk, inv = np.unique(np.concatenate([keys, bk]), return_inverse=True)
            uc = np.bincount(inv, weights=np.concatenate([counts, bc])).astype(np.int64)
            keys, counts, cut = _shrink(uk, uc, k)
            dropped += cut
        # Counter rows, then one row without a key carrying the task's
        # subtracted total and row count.
        n = len(keys)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.append(keys, 0), pa.int64(), mask=np.append(np.zeros(n, bool), True)),
                pa.array(np.append(counts, 0), pa.int64()),
                pa.array(np.append(np.zeros(n, np.int64), dropped), pa.int64()),
                pa.array(np.append(np.zeros(n, np.int64), rows), pa.int64()),
            ],
            names=["key", "estimate", "slack", "rows"],
        )

    return run


_SUMMARY = T.StructType(
    [
        T.StructField("key", T.LongType(), True),
        T.StructField("estimate", T.LongType(), True),
        T.StructField("slack", T.LongType(), True),
        T.StructField("rows", T.LongType(), True),
    ]
)


def heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with an upper-bound count.

    Guarantees, with ``n`` rows: every key with at least ``share * n`` rows is
    returned; none with fewer than ``share * n / 2``; each returned count is
    at least the true count and at most the true count plus ``share * n / 2``.
    The data is read once: each task's summary (at most ``k + 1`` rows, the
    totals riding along as a keyless row) is checkpointed, and the merge and
    the totals read that small table.
    """
    k = math.ceil(2.0 / share)
    parts = df.select(F.col(column).cast("bigint").alias(column)).mapInArrow(_summarise(column, k), _SUMMARY)
    parts = session.checkpointed(parts)
    merged = parts.groupBy("key").agg(
        F.sum("estimate").alias("estimate"), F.sum("slack").alias("slack"), F.sum("rows").alias("rows")
    )
    totals = merged.filter(F.col("key").isNull())
    slack = totals.select(F.coalesce(F.sum("slack"), F.lit(0))).scalar()
    n = totals.select(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
    upper = F.col("estimate") + slack
    return merged.filter(F.col("key").isNotNull() & (upper >= F.lit(share) * n)).select(
        F.col("key").cast("int").alias(column), upper.cast("bigint").alias("events")
    )
