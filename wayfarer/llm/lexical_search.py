"""Ranked lexical search of many items in all documents.

A corpus holds many documents that look the same to a given set of items:
copies, variants that differ in other words, and short texts with one or two
known words. Each document is therefore cut down to its *bag*, the known words
with their counts. Documents with equal bags and equal length norm form a class
and score the same for every item, so a class is scored once and its members
take their ranks by ascending id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import Words, buffers, sliced, words_in
from wayfarer.operators.sequence import top_k_per_group
from wayfarer.session import checkpointed

#: Words of items that are looked for in one pass over the documents.
BLOCK_TERMS = 1 << 20
#: Scores worked on at a time.
_CELLS = 1 << 21
#: Letters, digits and all bytes of characters beyond ASCII.
_TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def terms(column: pa.Array) -> Words:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    data, at = buffers(column)
    return words_in(_LOWER[data], at, _TERM_BYTES)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        found = terms(batch.column("text"))
        ids = batch.column("item_id").take(pa.array(np.repeat(np.arange(batch.num_rows), found.counts())))
        yield pa.RecordBatch.from_arrays([ids, pa.array(found.hashes().view(np.int64))], ["item_id", "term"])


def _bags(vocabulary: np.ndarray):
    """Cut texts down to (id, number of terms, bag); a bag is pairs of term number and count, by term number."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found, rows = terms(batch.column("text")), batch.num_rows
            hashes = found.hashes().view(np.int64)
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            row = np.repeat(np.arange(rows), found.counts())[known]
            entries, counts = np.unique(row * len(vocabulary) + place[known], return_counts=True)
            pairs = np.stack([entries % len(vocabulary), counts], axis=1).astype(np.uint32)
            ends = np.searchsorted(entries, np.arange(rows + 1) * len(vocabulary)) * 8
            bags = pa.LargeBinaryArray.from_buffers(pa.large_binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(pairs)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.counts()), bags.cast(pa.binary())], ["id", "n", "bag"]
            )

    return cut


def _entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and count of all entries of a column of bags."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    pairs = np.frombuffer(data, np.uint32)[at[0] // 4 : at[-1] // 4].reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(column)), np.diff(at) // 8), pairs[:, 0], pairs[:, 1]


def _holders(size: int):
    """In how many documents each term occurs, as far as one task sees: (term, df)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_entries(batch.column(0))[1], minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "df"])

    return count


def _best(item, score, order, k):
    """Positions of the k best of each item, equal scores by ``order``."""
    ranked = np.lexsort((order, -score, item))
    own = item[ranked]
    return ranked[np.arange(len(own)) - np.searchsorted(own, own) < k]


def _scores(item_ids: np.ndarray, item: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int):
    """Score classes (m, bag, members) for all items; a task returns each item's k best documents among its own.

    ``item`` and ``term`` list the terms of all items, ordered by term.
    """
    first = np.searchsorted(term, np.arange(len(weight) + 1))
    users = np.diff(first)
    n_items = len(item_ids)
    step = max(1, _CELLS // n_items)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, step):
                yield batch.slice(begin, step)

    def class_scores(batch: pa.RecordBatch) -> np.ndarray:
        scores = np.zeros(batch.num_rows * n_items, np.int64)
        row, number, count = _entries(batch.column("bag"))
        norm = batch.column("m").to_numpy()
        worth = weight[number] * (1_000_000_000 * count // (1000 * count + 8 * norm[row]))
        total = np.cumsum(users[number])
        begin = 0
        while begin < len(row):
            end = max(begin + 1, int(np.searchsorted(total, total[begin] + _CELLS, "right")))
            many = users[number[begin:end]]
            entry = np.repeat(np.arange(begin, end), many)
            use = np.arange(len(entry)) - np.repeat(np.cumsum(many) - many, many) + first[number[entry]]
            np.add.at(scores, row[entry] * n_items + item[use], worth[entry])
            begin = end
        return scores.reshape(batch.num_rows, n_items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_item, held_score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        held_members, held_count = np.zeros((0, k), np.int64), np.zeros(0, np.int64)
        for batch in slices(batches):
            scores = class_scores(batch)
            members = batch.column("members")
            count = np.diff(members.offsets.to_numpy())
            padded = np.zeros((batch.num_rows, k), np.int64)
            padded[np.arange(k) < count[:, None]] = members.flatten().to_numpy()
            # What is below the k-th best of this slice can't be among the k best of all.
            least = np.partition(scores, -k, axis=0)[-k] if batch.num_rows > k else np.zeros(n_items, np.int64)
            row, found = np.nonzero((scores >= least) & (scores > 0))
            held_item = np.concatenate([held_item, found])
            held_score = np.concatenate([held_score, scores[row, found]])
            held_members = np.concatenate([held_members, padded[row]])
            held_count = np.concatenate([held_count, count[row]])
            best = _best(held_item, held_score, held_members[:, 0], k)
            held_item, held_score, held_members, held_count = (
                part[best] for part in (held_item, held_score, held_members, held_count)
            )
        row, place = np.nonzero(np.arange(k) < held_count[:, None])
        doc, item_of, score = held_members[row, place], held_item[row], held_score[row]
        best = _best(item_of, score, doc, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(item_ids[item_of[best]]), pa.array(doc[best]), pa.array(score[best])], ["item_id", "doc_id", "score"]
        )

    return search


def _block_matches(docs: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """The k best documents for the items of one block, given as distinct (item_id, term)."""
    listed = pairs.toArrow()
    item_ids, item = np.unique(listed.column("item_id").to_numpy(), return_inverse=True)
    vocabulary, term = np.unique(listed.column("term").to_numpy(), return_inverse=True)
    by_term = np.argsort(term, kind="stable")
    bags = checkpointed(docs.mapInArrow(_bags(vocabulary), "id long, n long, bag binary"))
    size = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    counted = bags.select("bag").mapInArrow(_holders(len(vocabulary)), "term long, df long")
    counted = counted.groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[counted.column("term").to_numpy()] = counted.column("df").to_numpy()
    weight = np.floor(1000 * np.log((2 * size.documents + 2) / (2 * df + 1))).astype(np.int64)
    norm = F.expr(f"10 + (90 * n * {size.documents}L) div {max(size.terms, 1)}L").alias("m")
    known = bags.where("octet_length(bag) > 0 and id is not null").select("id", norm, "bag")
    # Only the k smallest ids of a class can be among the k best; Spark drops the others before the shuffle.
    place = F.row_number().over(Window.partitionBy("m", "bag").orderBy("id"))
    classes = (
        known.withColumn("place", place).where(F.col("place") <= k)
        .groupBy("m", "bag").agg(F.sort_array(F.collect_list("id")).alias("members"))
    )
    search = _scores(item_ids, item[by_term], term[by_term], weight, k)
    return classes.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_matches(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` documents that match each item best: (item_id, rank, doc_id, score).

    ``items`` has the columns item_id and text. The score sums, over the
    different terms of an item, the term's weight (rarer in the corpus is more)
    times its saturating count in the document, in whole numbers; longer
    documents need more occurrences. Only scores above 0 count, and equal ones
    rank by ascending document id.

    Null texts hold no terms; items without terms match nothing. Rows that
    share an item id are one item. Items without an id are left out; documents
    without one count in the statistics but are not returned. A document row
    that repeats another takes a rank of its own. Other columns are not read.

    Items are worked off in blocks of about a million terms, each a pass over
    all documents, so that what every task must know of them stays small.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    pairs = checkpointed(asked.mapInArrow(_item_terms, "item_id long, term long").distinct())
    blocks = 1 + pairs.count() // BLOCK_TERMS
    found = [
        _block_matches(source, block, k)
        for block in (pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number) for number in range(blocks))
        if not block.isEmpty()
    ]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = top_k_per_group(reduce(DataFrame.unionByName, found), ["item_id"], [F.desc("score"), F.asc("doc_id")], k)
    return best.select("item_id", "rank", "doc_id", "score")
