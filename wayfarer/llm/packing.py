"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest, each into the open sequence
that it leaves least room in. Where none fits, a new sequence is opened, of the
permitted length that costs least for each token it can still receive. In the
end every sequence is cut down to the shortest permitted length that holds its
contents. Each task packs the documents of its own input split, so nothing is
shuffled; a split leaves at most a few sequences underfilled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.text import sliced, words

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: What a sequence costs besides its tokens, as a number of tokens.
SEQUENCE_OVERHEAD = 16
#: Attention cost: this many tokens' worth for each token and each 1,000 tokens of sequence length.
ATTENTION_SHARE = 0.02

SCHEMA = "sequence_id long, capacity int, n_tokens int, segments array<struct<doc_id:long,start:long,length:int>>"


def sequence_cost(capacity: int) -> float:
    return SEQUENCE_OVERHEAD + capacity * (1 + ATTENTION_SHARE * capacity / 1000)


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """Pack pieces, none longer than the largest capacity: (capacity, indexes of its pieces) per sequence.

    Ties go to the piece given first and to the sequence opened first.
    """
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    left = sum(lengths)
    held: list[list[int]] = []
    used: list[int] = []
    open_room: list[tuple[int, int]] = []  # (room, sequence), sorted
    for i in order:
        length = lengths[i]
        at = bisect_left(open_room, (length, -1))
        if at < len(open_room):
            room, k = open_room.pop(at)
        else:
            room = min((c for c in sizes if c >= length), key=lambda c: (sequence_cost(c) / min(c, left), c))
            k = len(held)
            held.append([])
            used.append(0)
        held[k].append(i)
        used[k] += length
        left -= length
        if room > length:
            insort(open_room, (room - length, k))
    return [(next(c for c in sizes if c >= used[k]), held[k]) for k in range(len(held))]


def _packer(capacities: tuple[int, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    longest = max(capacities)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes = [], []
        for batch in batches:
            ids.append(batch.column(0).cast(pa.int64()))
            sizes.append(batch.column(1).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False))
        if not ids:
            return
        size = np.maximum(np.concatenate(sizes), 0)
        pieces = -(-size // longest)
        owner = np.repeat(np.arange(len(size)), pieces)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        length = np.minimum(size[owner] - start, longest)
        packed = best_fit(length.tolist(), capacities)
        base = TaskContext.get().partitionId() << 32
        doc = pa.concat_arrays(ids)
        for low in range(0, len(packed), 4096):
            part = packed[low : low + 4096]
            order = np.fromiter((i for _, held in part for i in held), np.int64)
            offsets = np.concatenate([[0], np.cumsum([len(held) for _, held in part])]).astype(np.int32)
            segments = pa.StructArray.from_arrays(
                [doc.take(pa.array(owner[order])), pa.array(start[order]), pa.array(length[order].astype(np.int32))],
                ["doc_id", "start", "length"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(base + low + np.arange(len(part))),
                    pa.array([c for c, _ in part], pa.int32()),
                    pa.array(np.add.reduceat(length[order], offsets[:-1]).astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), segments),
                ],
                ["sequence_id", "capacity", "n_tokens", "segments"],
            )

    return pack


def pack_sequences(
    docs: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", capacities: tuple[int, ...] = CAPACITIES
) -> DataFrame:
    """Training sequences that hold every token of every document once.

    One row per sequence: (sequence_id, capacity, n_tokens, segments), where a
    segment says which tokens of a document stand there: (doc_id, start,
    length), in order. ``capacities`` lists the permitted sequence lengths. A
    document longer than the largest is cut into pieces of that length and a
    rest. A row whose length is null, zero or negative has no tokens to place.
    Repeated rows are placed as often as they occur; ids may be null.
    """
    return docs.select(F.col(id_col).cast("long"), F.col(length_col).cast("long")).mapInArrow(_packer(capacities), SCHEMA)


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words(batch.column(1)).counts() + 1)], ["doc_id", "n_tokens"])


def pack_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: tuple[int, ...] = CAPACITIES
) -> DataFrame:
    """The sequences of :func:`pack_sequences` for texts measured by :func:`word_lengths`.

    One Python worker per task measures and packs; as two steps they would hold two.
    """
    pack = _packer(capacities)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: pack(_lengths(batches)), SCHEMA
    )


def word_lengths(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens): the words of each text and one end token; a null text has the end token alone."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _lengths, "doc_id long, n_tokens long"
    )
