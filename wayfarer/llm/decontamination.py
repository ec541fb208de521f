"""Benchmark items inside training documents: containment search over size partitions.

A test item of thirty words in a document of twenty thousand is invisible to
MinHash over whole documents. Items are therefore partitioned by their number
of shingles, and for each partition the documents are cut into blocks of that
size, so that an item and a block that holds it resemble each other. Each of
64 hash functions gives an item and a block one minimum; an equal minimum makes
a candidate. An item that is spread over several blocks is found as well, since
its smallest hash lies in one of them. Candidates are confirmed by the exact
share of the item's shingles that the whole document holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import lowered, shingles, sliced, words

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 64
#: Bytes of item text that are sent to the executors at once; a larger benchmark takes several passes.
ITEM_BYTES = 8 << 20

_FACTORS = np.random.default_rng(77).integers(1 << 62, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """The shingles of some items, and their minima by size partition and hash function."""

    def __init__(self, texts: list[str]):
        found = shingles(words(lowered(pa.array(texts, pa.string()))), SHINGLE_WORDS)
        self.shingles = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        sizes = np.array([len(s) for s in self.shingles])
        self.partitions = []
        for power in np.unique(np.ceil(np.log2(sizes[sizes > 0])).astype(int)):
            members = np.flatnonzero((sizes > 0) & (np.ceil(np.log2(np.maximum(sizes, 1))).astype(int) == power))
            minima = []
            for factor in _FACTORS:
                least = np.array([(self.shingles[i] * factor).min() for i in members], np.uint64)
                order = np.argsort(least, kind="stable")
                marked = np.zeros(1 << 20, bool)
                marked[(least >> np.uint64(44)).astype(np.int64)] = True
                minima.append((least[order], members[order], np.packbits(marked)))
            self.partitions.append((1 << int(power), minima))

    def candidates(self, hashes: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (document row, item) that agree in a minimum."""
        sizes = np.diff(first)
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        cuts = []
        for length, _ in self.partitions:
            blocks = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), blocks)
            within = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            cuts.append((row, first[row] + within * length))
        for k, factor in enumerate(_FACTORS):
            values = hashes * factor
            for (_, minima), (row, starts) in zip(self.partitions, cuts, strict=True):
                sorted_minima, members, marked = minima[k]
                least = np.minimum.reduceat(values, starts)
                place = (least >> np.uint64(44)).astype(np.int64)
                hit = np.flatnonzero(marked[place >> 3] & (np.uint8(128) >> (place & 7).astype(np.uint8)))
                low = np.searchsorted(sorted_minima, least[hit], "left")
                high = np.searchsorted(sorted_minima, least[hit], "right")
                for r, a, b in zip(row[hit], low, high, strict=True):
                    found.update((int(r), int(i)) for i in members[a:b])
        return found


def _matcher(ids: list[int | None], texts: list[str], threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(texts)
        for batch in sliced(batches, "text"):
            found = shingles(words(lowered(batch.column(1))), SHINGLE_WORDS)
            rows, items, shares = [], [], []
            for row, item in sorted(index.candidates(found.hashes, found.first)):
                own = found.hashes[found.first[row] : found.first[row + 1]]
                share = float(np.isin(index.shingles[item], own).mean())
                if share >= threshold:
                    rows.append(row)
                    items.append(ids[item])
                    shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                ["doc_id", "item_id", "containment"],
            )

    return matches


def contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = CONTAINMENT,
) -> DataFrame:
    """Benchmark items that documents contain: (doc_id, item_id, containment), one row for each pair.

    An item counts as contained if the document holds at least ``threshold`` of
    its distinct runs of five lower-case words, anywhere in the text. An item
    of one to four words has one run, which only a document of just these words
    holds. Null and empty texts match nothing; repeated rows give one row; ids
    may be null. ``items`` has the columns item_id and text. It is sent to the
    executors in parts of bounded size, each matched in one pass over the
    documents. At the threshold, fewer than one pair in 10 million is missed.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + size // ITEM_BYTES
    schema = "doc_id long, item_id long, containment double"
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        if part:
            match = _matcher([r.item_id for r in part], [r.text for r in part], threshold)
            matched = texts.mapInArrow(match, schema)
            found = matched if found is None else found.unionByName(matched)
    if found is None:
        return docs.sparkSession.createDataFrame([], schema)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
