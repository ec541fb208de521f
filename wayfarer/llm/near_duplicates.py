"""Near-duplicate documents by DartMinHash signatures and banding.

A document is a weighted set: its runs of five words, each weighted by how
often it occurs. DartMinHash throws darts at the plane of weight and rank of
every element: the darts of an element are a fixed random process that depends
only on the element, and those that fall within its weight count. Each dart
belongs to one signature coordinate, and the earliest dart of a coordinate is
kept. Two documents agree in a coordinate with a probability equal to their
weighted Jaccard similarity. Only darts up to a rank at which all coordinates
are expected to be hit are looked at, so a document costs one step per element
plus a number of darts that depends on the signature size alone.

Documents that share a band of coordinates are candidates. Each is compared
exactly with the first document of its bucket, which settles groups of copies
at a cost that grows with their size, not with its square. Buckets that are then
still not one class hold documents with common boilerplate, and maybe further
pairs. Two texts above the threshold always share one of their rarest runs of
words, so the documents of open buckets are brought together once more by those,
and what the boilerplate alone made look alike is never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.skew import spread_join
from wayfarer.llm.text import lowered, mix, shingles, sliced, words
from wayfarer.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 32
BAND_SIZE = 4
FREQUENCY_SLOTS = 1 << 17
FEW = 16
PARITY_BITS = 512


def weighted_elements(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each (row, element) once, with its number of occurrences, ordered by row."""
    order = np.lexsort((hashes, rows))
    h, r = hashes[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    at = np.flatnonzero(new)
    return r[at], h[at], np.diff(np.append(at, len(h))).astype(np.float64)


def dart_signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The earliest dart of each coordinate, as a hash, for every row: n_rows x size.

    Weights may be any positive numbers. The weight axis of an element is cut
    into cells of length one; a cell's darts arrive at rank gaps drawn from an
    exponential distribution, each at a random weight inside the cell, and
    those beyond the element's weight are left out. Rows without elements
    keep zeros.
    """
    best = np.full(n_rows * size, np.inf)
    darts = np.zeros(n_rows * size, np.uint64)
    cells = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), cells)
    cell = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    process = mix(elements[owner] ^ mix(cell.astype(np.uint64), 1))
    room, row = weights[owner] - cell, rows[owner]
    total = np.bincount(rows, weights, n_rows)
    present = total > 0
    # Coordinates left empty up to a rank are looked for up to twice that rank, until none is left.
    limit = np.where(present, size * (math.log(size) + 3) / np.where(present, total, 1), 0.0)
    rank = np.zeros(len(process))
    step = np.zeros(len(process), np.uint64)
    active = np.arange(len(process))
    while len(active):
        waiting = active
        while len(waiting):
            draw = mix(process[waiting] + step[waiting] * np.uint64(0xA0761D6478BD642F), 2)
            gap = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53))
            reached = rank[waiting] + gap
            inside = reached <= limit[row[waiting]]
            waiting, draw, reached = waiting[inside], draw[inside], reached[inside]
            rank[waiting] = reached
            step[waiting] += np.uint64(1)
            place = mix(draw, 3)
            hit = (place >> np.uint64(11)).astype(np.float64) / (1 << 53) < room[waiting]
            slot = row[waiting[hit]] * size + (mix(draw[hit], 4) % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, slot, reached[hit])
            first = best[slot] == reached[hit]
            darts[slot[first]] = draw[hit][first]
        empty = present & np.isinf(best.reshape(n_rows, size)).any(axis=1)
        limit = np.where(empty, 2 * limit, 0.0)
        active = active[empty[row[active]]]
    return darts.reshape(n_rows, size)


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = BANDS * BAND_SIZE
    for batch in sliced(batches, "text", 1 << 20):  # throwing darts has a cost per slice
        found = shingles(words(lowered(batch.column(1))), SHINGLE_WORDS)
        darts = dart_signatures(*weighted_elements(found.hashes, found.rows()), batch.num_rows, size)
        bands = np.zeros((batch.num_rows, BANDS), np.uint64)
        for k in range(BAND_SIZE):
            bands = mix(bands ^ darts[:, k::BAND_SIZE])
        filled = np.diff(found.first) > 0
        values = pa.array(bands[filled].ravel().view(np.int64))
        offsets = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values)], ["id", "bands"])


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two collections of shingle hashes."""
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    both, which = np.unique(np.concatenate([left, right]), return_inverse=True)
    a = np.bincount(which[: len(left)], minlength=len(both))
    b = np.bincount(which[len(left) :], minlength=len(both))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def _similarity_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(sliced(batches, "text"), "other_text"):
        a = shingles(words(lowered(batch.column("text"))), SHINGLE_WORDS)
        b = shingles(words(lowered(batch.column("other_text"))), SHINGLE_WORDS)
        found = [
            similarity(a.hashes[a.first[i] : a.first[i + 1]], b.hashes[b.first[i] : b.first[i + 1]])
            for i in range(batch.num_rows)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"]
        )


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The exact similarity of each pair (a, b) of text ids."""
    left = texts.select(F.col("id").alias("a"), "text")
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("other_text"))
    return checkpointed(
        spread_join(spread_join(pairs, left, "a"), right, "b").select("a", "b", "text", "other_text")
        .mapInArrow(_similarity_batches, "a long, b long, similarity double")
    )


def _linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs that reach the threshold, the smaller id first."""
    found = _compared(pairs, texts).where(F.col("similarity") >= threshold)
    return checkpointed(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _counted_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of words; the second occurrence of a run has a hash of its own, and so on."""
    found = shingles(words(lowered(column)), SHINGLE_WORDS)
    rows, runs, times = weighted_elements(found.hashes, found.rows())
    times = times.astype(np.int64)
    number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(rows, times), mix(np.repeat(runs, times) + number.astype(np.uint64), 6)


def _slots(runs: np.ndarray) -> np.ndarray:
    return (runs % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)


def _run_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in sliced(batches, "text"):
        total += np.bincount(_slots(_counted_runs(batch.column("text"))[1]), minlength=FREQUENCY_SLOTS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["slot", "n"])


def _rare_runs(frequency: np.ndarray, threshold: float):
    """The rarest runs of each text that a text above the threshold can't all lack: (id, size, run, place, short).

    ``place`` is the number of still rarer runs in the text; ``short`` marks the
    fewer runs that do if the other text is not shorter.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            rows, runs = _counted_runs(batch.column("text"))
            order = np.lexsort((runs, frequency[_slots(runs)], rows))
            rows, runs = rows[order], runs[order]
            size = np.bincount(rows, minlength=batch.num_rows)
            place = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
            own = size[rows]
            chosen = place <= own - np.ceil(threshold * own - 1e-6)
            short = place <= own - np.ceil(2 * threshold / (1 + threshold) * own - 1e-6)
            ids = batch.column("id").take(pa.array(rows[chosen]))
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, (own[chosen], runs[chosen].view(np.int64), place[chosen], short[chosen]))],
                ["id", "size", "run", "place", "short"],
            )

    return select


def _parity_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each of 512 slots, whether a text has an odd number of runs in it, as eight longs.

    Two texts differ in at least as many runs as they do in slots.
    """
    for batch in sliced(batches, "text"):
        rows, runs = _counted_runs(batch.column("text"))
        slot = rows * PARITY_BITS + (mix(runs, 8) % np.uint64(PARITY_BITS)).astype(np.int64)
        odd = np.bincount(slot, minlength=batch.num_rows * PARITY_BITS) % 2
        longs = np.packbits(odd.astype(np.uint8)).view(np.int64)
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * (PARITY_BITS // 64)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(offsets, pa.array(longs))], ["id", "parity"])


def _shared_rare_runs(texts: DataFrame, threshold: float) -> DataFrame:
    """The rarest runs of each text, as far as another text has them too."""
    # A table of fixed size: a slot shared by several runs makes them seem more frequent, which costs work, not results.
    counted = texts.mapInArrow(_run_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    frequency[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    rare = texts.mapInArrow(_rare_runs(frequency, threshold), "id long, size long, run long, place long, short boolean")
    shared = rare.groupBy("run").agg(F.count("*").alias("n"), F.count_if("short").alias("n_short")).where("n > 1 and n_short > 0")
    return checkpointed(spread_join(rare, shared, "run"))


def _likely_pairs(rare: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts from different classes that are the most likely to connect them.

    A run that many have is common ground, like the original of edited copies.
    Most copies are at least as similar to those with the fewest edits as to each
    other, so through its two rarest such runs each text meets those alone.
    """
    rare = rare.join(classes, "id")
    rarest = F.row_number().over(Window.partitionBy("id", F.col("n_short") > FEW).orderBy("place"))
    meeting = rare.withColumn("turn", rarest).where((F.col("n_short") <= FEW) | (F.col("turn") <= 2))
    left = meeting.select("run", F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("class").alias("class_a"))
    fewest_edits = F.row_number().over(Window.partitionBy("run").orderBy("place", "id"))
    right = rare.where("short").withColumn("turn", fewest_edits).where(F.col("turn") <= FEW).select("run", F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("class").alias("class_b"))
    met = left.join(right, "run").where(
        (F.col("class_a") != F.col("class_b")) & (F.col("size_b") <= F.col("size_a")) & (F.col("size_b") >= threshold * F.col("size_a") - 1e-6)
    )
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _remaining_pairs(rare: DataFrame, classes: DataFrame, parities: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of texts from different classes that can reach the threshold.

    One text of such a pair is outside the class that most texts with the run are
    in, so texts of that class never meet each other. Pairs whose parities already
    differ in more slots than the threshold allows runs are left out.
    """
    rare = rare.join(classes, "id")
    held = rare.groupBy("run", "class").agg(F.count("*").alias("n"))
    bulk = held.groupBy("run").agg(F.max_by("class", F.struct("n", "class")).alias("bulk"), F.count("*").alias("classes"))
    met = checkpointed(spread_join(rare, bulk.where("classes > 1"), "run").join(parities, "id"))
    columns = ("id", "size", "class", "short", "place", "parity")
    left, right = (met.select("run", "bulk", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "ab")
    both = F.col("size_a") + F.col("size_b")
    # The runs before the first one that two texts share are in one of them only.
    possible = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    differing = sum(F.bit_count(F.col("parity_a")[k].bitwiseXOR(F.col("parity_b")[k])) for k in range(PARITY_BITS // 64))
    pairs = spread_join(left.where("class_a <> bulk").drop("bulk"), right.drop("bulk"), "run").where(
        (F.col("class_a") != F.col("class_b"))
        & F.when(F.col("size_b") <= F.col("size_a"), F.col("short_b")).otherwise(F.col("short_a"))
        & (possible >= threshold / (1 + threshold) * both - 1e-6)
        & (differing <= (1 - threshold) / (1 + threshold) * both + 1e-6)
    )
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def _merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The classes (id, class) after the links (a, b) have joined some of them."""
    ends = [classes.select(F.col("id").alias(side), F.col("class").alias(f"class_{side}")) for side in "ab"]
    between = links.join(ends[0], "a").join(ends[1], "b").select(F.col("class_a").alias("a"), F.col("class_b").alias("b"))
    joined = connected_components(between.distinct()).withColumnRenamed("node", "class")
    return checkpointed(spread_join(classes, joined, "class", "left").select("id", F.coalesce("component", "class").alias("class")))


def _links_by_rare_runs(texts: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that connect all classes between which there is a pair above the threshold.

    The likely pairs come first. They join most classes that belong together, so
    that few pairs remain to be compared.
    """
    rare = _shared_rare_runs(texts, threshold)
    likely = _linked(_likely_pairs(rare, classes, threshold), texts, threshold)
    parities = texts.mapInArrow(_parity_batches, "id long, parity array<long>")
    rest = _remaining_pairs(rare, _merged(classes, likely), parities, threshold)
    return likely.unionByName(_linked(rest, texts, threshold))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = SIMILARITY
) -> DataFrame:
    """The class of every document: (<id_col>, class_id, n_links).

    Two documents are linked if their runs of five lower-case words have a
    weighted Jaccard similarity of at least ``threshold`` (a text of one to
    four words has one run), or if their texts are equal. A class is what links
    connect, named by its smallest id; a document without links is its own
    class. ``n_links`` counts the links found between the document's text and
    different texts; equal texts share it.

    A null text counts as empty, and empty texts equal one another. Rows with
    the same id and text give one row. Rows with a null id are left out.
    Banding finds a pair at the threshold in all but one of 10 million cases.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id is not null")
    keys = source.select("id", F.unhex(F.md5("text")).alias("key")).distinct()
    firsts = keys.groupBy("key").agg(F.min("id").alias("first"))
    members = checkpointed(spread_join(keys, firsts, "key").select("id", "first"))
    signed = source.mapInArrow(_band_batches, "id long, bands array<long>")
    alone = members.where("id = first").select("id")
    banded = checkpointed(signed.join(alone, "id", "left_semi").dropDuplicates(["id"]))
    entries = banded.select("id", F.posexplode("bands").alias("band", "value")).select(
        "id", F.xxhash64("band", "value").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(spread_join(entries, buckets, "bucket").select("id", "bucket", "leader", "n"))
    pairs = checkpointed(shared.where("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct())
    texts = checkpointed(source.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))
    links = _linked(pairs, texts, threshold)
    classes = connected_components(links)
    # A bucket of two has been settled; a larger one is open while it holds several classes.
    known = spread_join(shared.where("n > 2"), classes.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("id", "bucket", F.coalesce("component", "id").alias("class"))
    still_open = known.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    waiting = checkpointed(spread_join(known, still_open.select("bucket"), "bucket").select("id", "class").distinct())
    more = _links_by_rare_runs(texts.join(waiting.select("id"), "id", "left_semi"), waiting, threshold)
    if not more.isEmpty():
        links = checkpointed(links.unionByName(more))
        classes = connected_components(links)
    degree = links.select("a").union(links.select("b")).groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n_links"))
    known = classes.join(degree, "node").select(F.col("node").alias("first"), "component", "n_links")
    return spread_join(members, known, "first", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "first").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
