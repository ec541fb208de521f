"""Exact copies among documents, found by an exchange of compressed fingerprints.

Most texts are unique, so they should never leave the machine that reads them.
Each task sends only the sorted fingerprints of its texts, as Golomb-coded
differences, to the owners of their ranges. An owner sees the fingerprints of
all tasks and answers each list with a bitmap of those that it got more than
once. Only the texts marked there are shuffled and compared byte by byte, so a
fingerprint can be short: a false alarm costs one more text, not a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.joins import join_lookup, spread_lookup
from wayfarer.session import checkpointed

#: At a billion documents one text in 17,000 shares its fingerprint with another by chance.
FINGERPRINT_BITS = 44
#: Documents whose fingerprints travel together.
CHUNK = 1 << 16
#: Fingerprints that one owner compares.
OWNED = 1 << 23

_SENT = "chunk long, owner int, ids array<long>, digests array<binary>, n int, rest_bits int, code binary"


def golomb_encode(values: np.ndarray, span: int) -> tuple[int, bytes]:
    """Sorted different numbers below ``span`` as a Golomb code: (bits of a remainder, code).

    The differences are divided by a power of two near their mean; all
    quotients follow in unary, then all remainders in binary.
    """
    gaps = np.diff(values, prepend=0)
    rest_bits = max(0, int(span / max(len(values), 1) * 0.69).bit_length() - 1)
    stops = np.cumsum((gaps >> rest_bits) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(values) else 0, np.uint8)
    unary[stops] = 1
    rests = (gaps[:, None] >> np.arange(rest_bits)) & 1
    return rest_bits, np.packbits(np.concatenate([unary, rests.ravel().astype(np.uint8)])).tobytes()


def golomb_decode(n: int, rest_bits: int, code: bytes) -> np.ndarray:
    """The ``n`` numbers of a Golomb code."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    # The n-th one ends the unary part; the remainders after it add further ones.
    stops = np.flatnonzero(bits)[:n]
    begin = int(stops[-1]) + 1 if n else 0
    rests = bits[begin : begin + n * rest_bits].reshape(n, rest_bits).astype(np.int64)
    quotients = np.diff(stops, prepend=-1) - 1
    return np.cumsum((quotients << rest_bits) + (rests << np.arange(rest_bits)).sum(axis=1))


def _fingerprints(digests: pa.Array) -> np.ndarray:
    data = np.frombuffer(b"".join(digests.to_pylist()), np.uint8).reshape(len(digests), -1)
    return (data[:, :8].copy().view(">u8").ravel() >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)


def _edges(owners: int) -> np.ndarray:
    """Where the range of each owner begins, and the end of the last."""
    return np.array([(owner << FINGERPRINT_BITS) // owners for owner in range(owners + 1)], np.int64)


def _send(owners: int):
    edges = _edges(owners)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, chunk in enumerate(chunks(batches)):
            prints = _fingerprints(chunk.column("digest"))
            order = np.argsort(prints, kind="stable")
            prints, chunk = prints[order], chunk.take(pa.array(order))
            at = np.searchsorted(prints, edges)
            messages = []
            for owner in np.flatnonzero(np.diff(at)).tolist():
                begin, end = int(at[owner]), int(at[owner + 1])
                asked = np.unique(prints[begin:end])
                rest_bits, code = golomb_encode(asked - edges[owner], int(edges[owner + 1] - edges[owner]))
                own = chunk.slice(begin, end - begin)
                messages.append(
                    {
                        "chunk": task + number,
                        "owner": owner,
                        "ids": own.column("id").to_pylist(),
                        "digests": own.column("digest").to_pylist(),
                        "n": len(asked),
                        "rest_bits": rest_bits,
                        "code": code,
                    }
                )
            if messages:
                yield pa.RecordBatch.from_pylist(messages, _ARROW_SENT)

    return send


_ARROW_SENT = pa.schema(
    [
        ("chunk", pa.int64()),
        ("owner", pa.int32()),
        ("ids", pa.list_(pa.int64())),
        ("digests", pa.list_(pa.binary())),
        ("n", pa.int32()),
        ("rest_bits", pa.int32()),
        ("code", pa.binary()),
    ]
)


def _answer(messages: pa.Table) -> pa.Table:
    """For each list that one owner got, a bitmap of the fingerprints that other lists hold too."""
    counts = messages.column("n").to_pylist()
    lists = [
        golomb_decode(n, bits, code)
        for n, bits, code in zip(counts, messages.column("rest_bits").to_pylist(), messages.column("code").to_pylist())
    ]
    prints = np.concatenate(lists)
    order = np.argsort(prints)
    same = np.diff(prints[order]) == 0
    repeated = np.zeros(len(prints), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    bitmaps = [np.packbits(part).tobytes() for part in np.split(repeated, np.cumsum(counts)[:-1])]
    return pa.table({"chunk": messages.column("chunk"), "owner": messages.column("owner"), "bitmap": bitmaps})


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, digests = (batch.column(name)[row].values for name in ("ids", "digests"))
            _, which, times = np.unique(_fingerprints(digests), return_inverse=True, return_counts=True)
            elsewhere = np.unpackbits(np.frombuffer(batch.column("bitmap")[row].as_py(), np.uint8))
            suspect = (times[which] > 1) | (elsewhere[which] > 0)
            yield pa.RecordBatch.from_arrays([ids, digests, pa.array(suspect)], ["id", "digest", "suspect"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents have equal texts: (<id_col>, keep_id, group_size, kept, text_sha256).

    Texts are equal if they have the same bytes once every run of spaces, tabs
    and line breaks is one space; a null text is empty, and empty texts are
    equal. Of equal texts the one with the smallest id stays. ``group_size`` is
    the number of rows with the text, ``text_sha256`` the digest of the text
    with single spaces.

    Rows with a null id are left out. Rows that repeat both id and text count
    in ``group_size`` and come out as one row. Other columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    source = source.where("id is not null")
    spaced = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ").alias("text")
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    owners = 1 + docs.count() // OWNED
    sent = checkpointed(source.select("id", spaced).select("id", digest).mapInArrow(_send(owners), _SENT))
    answers = (
        sent.select("chunk", "owner", "n", "rest_bits", "code")
        .groupBy("owner")
        .applyInArrow(_answer, "chunk long, owner int, bitmap binary")
    )
    marked = checkpointed(
        sent.select("chunk", "owner", "ids", "digests")
        .join(answers, ["chunk", "owner"])
        .mapInArrow(_marked, "id long, digest binary, suspect boolean")
    )
    suspects = marked.where("suspect").select("id", "digest").distinct()
    # Grouping by the text itself is the comparison byte by byte; repeats meet before they are shuffled.
    groups = (
        join_lookup(source, suspects.select("id").distinct(), "id", "left_semi")
        .select("id", spaced)
        .groupBy("text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(digest, "keep_id", "group_size")
    )
    unique = marked.where("not suspect").select("id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return unique.unionByName(spread_lookup(suspects, groups, "digest", "id")).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
