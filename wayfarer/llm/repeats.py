"""Removal of text that repeats, by suffix arrays over shards.

A byte goes if a string of 100 bytes around it begins earlier somewhere in the
corpus. Most text occurs once, so the first step finds what can repeat at all:
each 100-byte window is represented by the smallest hash of the 20-byte strings
in it, and equal windows have the same one. Windows whose hash turns up once are
unique. The rest is cut into pieces, runs of windows with the same hash, and
dealt out by it, so that equal windows meet in one shard.

A shard takes each different piece once, sorts its suffixes, and finds the
windows that share 100 bytes; all but the earliest are repeats. Pieces around a
very common string would overfill a shard. They are spread over all shards,
window by window, and merged there by binary search among the sorted hashes of
the windows. A task also keeps what it has seen, so that of many copies of a
passage only about one for each task is dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.suffixes import common_prefixes, suffix_array
from wayfarer.llm.text import _BASE, _BYTE_CODES, _INVERSE, power_table, buffers, mix, sliced
from wayfarer.session import checkpointed

WINDOW = 100
GRAM = 20
SLICE = 1 << 18
#: Pieces in a shard, on average. Grams that occur more often than this are spread window by window.
SHARD_PIECES = 8_000
HOT = 20_000


def _runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest gram: (row, start, windows, gram, loops, sums).

    ``loops`` marks runs in which that gram occurs twice, so that a run may
    repeat itself. ``sums`` are running sums from which any string's hash follows.
    """
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power_table(_BASE, n), out=sums[1:])
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return none, none, none, none.astype(np.uint64), none.astype(bool), sums
    grams = (sums[GRAM:] - sums[:-GRAM]) * power_table(_INVERSE, n)[: n - GRAM + 1]
    least = grams
    # The smallest of 64 grams by doubling, then of 80; the last one ends with the 99th byte of the window.
    for step in (1, 2, 4, 8, 16, 32, 16):
        least = np.minimum(least[:-step], least[step:])
    least = least[: n - WINDOW + 1]
    new = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    # A run ends with its text; windows that reach over the end do not count.
    edges = np.concatenate([at, np.maximum(at - WINDOW + 1, 0)])
    new[edges[edges < len(least)]] = True
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(least)))
    row = np.searchsorted(at, start, "right") - 1
    keep = start + WINDOW <= at[row + 1]
    row, start, count = row[keep], start[keep], count[keep]
    # Windows that repeat within 80 bytes hold their smallest gram twice: the window after it has the same one.
    twice = np.flatnonzero((grams[: len(least) - 1] == least[:-1]) & ~new[1:])
    loops = np.searchsorted(twice, start) < np.searchsorted(twice, start + count)
    return row, start, count, least[start], loops, sums


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _gram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", SLICE):
        row, _, _, gram, loops, _ = _runs(*buffers(batch.column("text")))
        key = batch.column("key").to_numpy(zero_copy_only=False)[row]
        yield pa.RecordBatch.from_arrays([_signed(gram), pa.array(key), pa.array(loops)], ["gram", "key", "loops"])


def _string_hashes(sums: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    plain = (sums[start + length] - sums[start]) * power_table(_INVERSE, len(sums))[start]
    return mix(plain ^ mix(length.astype(np.uint64), 5), 6)


def _gathered(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The byte strings at the given places as one binary column."""
    offsets = np.concatenate([[0], np.cumsum(length)])
    index = np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])
    return pa.Array.from_buffers(
        pa.binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[index])]
    )


class _Seen:
    """The earliest occurrence that a task has met of recent pieces, by hash; of fixed size."""

    SLOTS = 1 << 18

    def __init__(self) -> None:
        self.digest = np.zeros(self.SLOTS, np.uint64)
        self.at = np.full((3, self.SLOTS), np.iinfo(np.int64).max)

    def later(self, digest: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which occurrences ``at`` (document, key, start) follow an earlier one of the same piece."""
        order = np.lexsort((at[2], at[1], at[0], digest))
        d, a = digest[order], at[:, order]
        later = np.zeros(len(d), bool)
        head = np.ones(len(d), bool)
        head[1:] = d[1:] != d[:-1]
        lead = np.maximum.accumulate(np.where(head, np.arange(len(d)), 0))
        later = (a != a[:, lead]).any(axis=0)
        first = np.flatnonzero(head)
        slot = (d[first] >> np.uint64(46)).astype(np.int64)
        known = self.digest[slot] == d[first]
        before, own = self.at[:, slot], a[:, first]
        earlier = _precedes(before, own) & known
        later[first[earlier]] = True
        fresh = ~earlier
        self.digest[slot[fresh]] = d[first][fresh]
        self.at[:, slot[fresh]] = own[:, fresh]
        # Two pieces of this batch may want one slot; the arrays must agree on who has it.
        clash = self.digest[slot] != d[first]
        self.at[:, slot[fresh & ~clash]] = own[:, fresh & ~clash]
        result = np.zeros(len(d), bool)
        result[order] = later
        return result


def _precedes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[0] < b[0]) | ((a[0] == b[0]) & ((a[1] < b[1]) | ((a[1] == b[1]) & (a[2] < b[2]))))


PIECE_SCHEMA = (
    "gram long, digest long, doc long, key long, start long, windows int, loops boolean, repeated boolean, text binary"
)


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of text that can repeat. A hot gram's pieces are cut into single windows, without their text."""
    seen = _Seen()
    for batch in sliced(batches, "text", SLICE):
        data, at = buffers(batch.column("text"))
        row, start, count, gram, loops, sums = _runs(data, at)
        lists = batch.column("grams")
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        listed = lists.flatten()
        codes = mix(listed.field("gram").to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(owner.astype(np.uint64), 7))
        if not len(codes) or not len(row):
            continue
        order = np.argsort(codes)
        codes, heat = codes[order], listed.field("hot").to_numpy(zero_copy_only=False)[order].astype(bool)
        own = mix(gram ^ mix(row.astype(np.uint64), 7))
        place = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        found = codes[place] == own
        row, start, count, gram, loops = row[found], start[found], count[found], gram[found], loops[found]
        hot = heat[place[found]]
        cold, times = ~hot, count[hot]
        single = np.repeat(start[hot], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        n_cold = int(cold.sum())
        row = np.concatenate([row[cold], np.repeat(row[hot], times)])
        start = np.concatenate([start[cold], single])
        count = np.concatenate([count[cold], np.ones(len(single), np.int64)])
        length = count + WINDOW - 1
        digest = mix((sums[start + length] - sums[start]) * power_table(_INVERSE, len(sums))[start] ^ mix(length.astype(np.uint64), 5))
        gram = np.concatenate([gram[cold], digest[n_cold:]])
        loops = np.concatenate([loops[cold], np.zeros(len(single), bool)])
        doc = batch.column("doc").to_numpy(zero_copy_only=False)[row]
        key = batch.column("key").to_numpy(zero_copy_only=False)[row]
        within = start - at[row]
        later = seen.later(digest, np.stack([doc, key, within]))
        length[n_cold:] = 0
        length[later] = 0
        # Neighbouring windows that are settled go on as one run.
        settled = n_cold + np.flatnonzero(later[n_cold:])
        keep = np.ones(len(row), bool)
        if len(settled):
            head = np.append(True, (np.diff(start[settled]) != 1) | (np.diff(row[settled]) != 0))
            count[settled[head]] = np.diff(np.append(np.flatnonzero(head), len(settled)))
            keep[settled[~head]] = False
        yield pa.RecordBatch.from_arrays(
            [
                _signed(gram[keep]), _signed(digest[keep]), pa.array(doc[keep]), pa.array(key[keep]), pa.array(within[keep]),
                pa.array(count[keep].astype(np.int32)), pa.array(loops[keep]), pa.array(later[keep]),
                _gathered(data, start[keep], length[keep]),
            ],
            ["gram", "digest", "doc", "key", "start", "windows", "loops", "repeated", "text"],
        )


def _resolve(shard: pa.Table) -> pa.Table:
    """The repeated windows among the pieces of a shard, as runs (key, start, windows)."""
    settled = shard.filter(shard["repeated"]).select(["key", "start", "windows"])
    shard = shard.filter(pc.invert(shard["repeated"]))
    column = {name: shard[name].to_numpy() for name in ("gram", "digest", "doc", "key", "start", "windows", "loops")}
    order = np.lexsort((column["start"], column["key"], column["doc"], column["digest"]))
    column = {name: values[order] for name, values in column.items()}
    # Equal pieces: every occurrence but the earliest repeats as a whole.
    lead = np.searchsorted(column["digest"], column["digest"])
    again = (column["key"] != column["key"][lead]) | (column["start"] != column["start"][lead])
    runs = [np.stack([column["key"][again], column["start"][again], column["windows"][again]])]
    runs.append(np.stack([c.to_numpy() for c in settled.columns]))
    # Different pieces around the same gram: their suffixes tell which windows they share.
    first = np.flatnonzero(lead == np.arange(len(lead)))
    _, which, variants = np.unique(column["gram"][first], return_inverse=True, return_counts=True)
    first = first[(variants[which] > 1) | column["loops"][first]]
    texts = shard["text"].combine_chunks().take(pa.array(order[first]))
    if len(first):
        at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(first) + 1].astype(np.int64)
        text = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        places = suffix_array(text, WINDOW)
        group = np.cumsum(common_prefixes(text, places, WINDOW) < WINDOW)
        piece = np.searchsorted(at, places, "right") - 1
        offset = places - at[piece]
        valid = offset < column["windows"][first][piece]
        places, group, piece, offset = places[valid], group[valid], first[piece[valid]], offset[valid]
        start = column["start"][piece] + offset
        order = np.lexsort((start, column["key"][piece], column["doc"][piece], group))
        repeated = np.zeros(len(order), bool)
        repeated[1:] = group[order[1:]] == group[order[:-1]]
        chosen = order[repeated]
        chosen = chosen[np.argsort(places[chosen])]
        new = np.ones(len(chosen), bool)
        new[1:] = (places[chosen[1:]] != places[chosen[:-1]] + 1) | (piece[chosen[1:]] != piece[chosen[:-1]])
        head = np.flatnonzero(new)
        runs.append(np.stack([column["key"][piece[chosen[head]]], start[chosen[head]], np.diff(np.append(head, len(chosen)))]))
    key, start, windows = np.concatenate(runs, axis=1)
    return pa.table({"key": key, "start": start, "windows": windows})


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text that are left, with the number and the runs of those removed."""
    for batch in sliced(batches, "text"):
        data, at = buffers(batch.column("text"))
        lists = batch.column("runs")
        runs = lists.flatten()
        row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        start = runs.field("start").to_numpy(zero_copy_only=False) + at[row]
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + runs.field("windows").to_numpy(zero_copy_only=False) + WINDOW - 1, -1)
        gone = np.cumsum(edges[:-1]) > 0
        sums = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        begins[at[:-1][at[:-1] < len(data)]] |= gone[at[:-1][at[:-1] < len(data)]]
        spans = np.concatenate([[0], np.cumsum(begins)])
        removed = sums[at[1:]] - sums[at[:-1]]
        kept_at = at - sums[at]
        kept = pa.Array.from_buffers(
            pa.large_binary(), batch.num_rows, [None, pa.py_buffer(kept_at), pa.py_buffer(data[~gone])]
        )
        found = {"n_bytes": np.diff(at), "n_removed": removed, "n_spans": spans[at[1:]] - spans[at[:-1]]}
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in ("text", "runs")}
        columns |= {name: pa.array(values) for name, values in found.items()} | {"kept": kept.cast(pa.binary())}
        yield pa.RecordBatch.from_pydict(columns)


def repeated_runs(keyed: DataFrame, id_col: str) -> DataFrame:
    """Runs of windows that repeat an earlier one: (key, start, windows), from ``keyed(<id_col>, _text, _key)``."""
    key, text = F.col("_key").alias("key"), F.col("_text").alias("text")
    grams = keyed.select(key, text).mapInArrow(_gram_batches, "gram long, key long, loops boolean")
    counts = grams.groupBy("gram").agg(F.count("*").alias("n"), F.max("loops").alias("loops")).where("n > 1 or loops")
    counts = checkpointed(counts.select("gram", "n", (F.col("n") > HOT).alias("hot")))
    shards = 1 + (counts.agg(F.sum("n")).first()[0] or 0) // SHARD_PIECES
    # Joining on a hash of the gram makes Spark shuffle both sides for this join, so that it can split a hot gram.
    wanted = (
        grams.select(F.xxhash64("gram").alias("slot"), "key")
        .join(counts.select(F.xxhash64("gram").alias("slot"), "gram", "hot"), "slot")
        .groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("gram", "hot")).alias("grams"))
    )
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc")
    # The texts enter with the columns that without_repeats joins, so that Spark shuffles them once for both.
    pieces = keyed.join(wanted, "_key").select(doc, key, text, "grams").mapInArrow(_piece_batches, PIECE_SCHEMA)
    # What a task has already found to repeat only passes through, so it is spread by document.
    dealt = F.when(F.col("repeated"), F.xxhash64("key", "start")).otherwise(F.xxhash64("gram"))
    # Every task gets as many shards as the others; a hash of the shard's number would leave some tasks with twice the usual work.
    tasks = min(shards, int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = -(-shards // tasks) * tasks
    pieces = pieces.withColumn("shard", F.pmod(dealt, F.lit(shards))).withColumn("task", F.pmod("shard", F.lit(tasks)).cast("int"))
    return pieces.repartitionById(tasks, "task").groupBy("task", "shard").applyInArrow(_resolve, "key long, start long, windows long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same
    document. Strings are compared in the texts as given, not in what is left,
    and never reach over the end of a text. Returns the other columns and
    n_bytes, n_removed, n_spans, kept: the bytes of the text in UTF-8, those
    removed, the unbroken runs they form, and the rest joined together, as
    bytes, since a cut may fall within a character. Columns of ``docs`` with
    these names are replaced.

    A null text is empty, and a null id comes before all others. Different
    texts under one id count as separate documents in a fixed order; a repeated
    row is the same document and has the same result, once for each row.
    """
    keyed = docs.withColumn("_text", F.coalesce(text_col, F.lit(""))).withColumn("_key", F.xxhash64(id_col, "_text"))
    runs = repeated_runs(keyed, id_col)
    runs = runs.groupBy(F.col("key").alias("_key")).agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    others = [f for f in docs.schema.fields if f.name not in (text_col, "text", "runs", "n_bytes", "n_removed", "n_spans", "kept")]
    added = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    joined = keyed.join(runs.withColumnRenamed("runs", "_runs"), "_key", "left")
    return joined.select(
        *[f.name for f in others], F.col("_text").alias("text"), F.col("_runs").alias("runs")
    ).mapInArrow(_kept_batches, T.StructType([*others, *added.fields]))


def readable(kept: str) -> Column:
    """The rest of a text as a string; what a cut left of a character goes too, as do replacement characters."""
    return F.regexp_replace(F.make_valid_utf8(F.col(kept).cast("string")), "\ufffd", "")
