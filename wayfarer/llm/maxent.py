"""Hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class, given the words before it,
times its own share of the class. Classes hold words with like endings and
about equal mass. The class softmax sums weights of hashed features: the last
word, the last two, and the one before the last alone, which skips a word. It is
trained in rounds: every task takes gradient steps through its share of the
round's documents, and the average of all tasks' changes updates the model.
Word counts, which give the shares, cover the whole training text.

The counts of a corpus fit in no single memory, so documents are scored in
blocks. A block is sent the total counts of just those of its words that occur
in other blocks too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.text import buffers, mix, sliced, words_in
from wayfarer.session import new_work_dir

CLASSES = 24
BUCKET_BITS = 14
FEATURES = 3
ROUNDS = 3
#: Tokens that a gradient step takes together, and that are scored together.
STEP_TOKENS, SCORED_TOKENS = 1 << 16, 1 << 14
RATE = 0.3
SMOOTHING = 0.1
BLOCK_BYTES = 24 << 20
END, START = np.uint64(1), np.uint64(2)


@dataclass
class Tokens:
    """Words and one end token per text: the hash of each, its last two bytes, and the n + 1 first tokens."""

    hashes: np.ndarray
    endings: np.ndarray
    first: np.ndarray


def tokens(column: pa.Array) -> Tokens:
    """The tokens of a text column, with A to Z in lower case; a null text has the end token alone."""
    data, at = buffers(column)
    found = words_in(data + (((data >= 65) & (data <= 90)) * np.uint8(32)), at)
    n_rows = len(at) - 1
    first = found.first + np.arange(n_rows + 1)
    hashes = np.full(first[-1], END)
    endings = np.zeros(first[-1], np.int32)
    place = np.arange(len(found.starts)) + np.repeat(np.arange(n_rows), found.counts())
    hashes[place] = found.hashes()
    last = found.ends - 1
    before = np.where(last > found.starts, found.data[np.maximum(last - 1, 0)], 0).astype(np.int32)
    endings[place] = found.data[last].astype(np.int32) << 8 | before
    return Tokens(hashes, endings, first)


def context_features(found: Tokens) -> np.ndarray:
    """The hashed features of each token's context: FEATURES x tokens."""
    n = len(found.hashes)
    place = np.arange(n) - np.repeat(found.first[:-1], np.diff(found.first))
    padded = np.concatenate([np.full(2, START), found.hashes])
    last = np.where(place > 0, padded[1 : n + 1], START)
    skip = np.where(place > 1, padded[:n], START)
    shift = np.uint64(64 - BUCKET_BITS)
    return np.stack([mix(last, 1), mix(last ^ mix(skip, 2), 3), mix(skip, 4)]).__rshift__(shift).astype(np.int32)


def class_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probabilities, classes x contexts. The last column of the weights is the bias."""
    score = np.take(weights, features[0], axis=1)
    for own in features[1:]:
        score += np.take(weights, own, axis=1)
    score += weights[:, -1:]
    score -= score.max(axis=0)
    score -= np.log(np.exp(score).sum(axis=0))
    return score


def gradient_steps(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """Adaptive gradient steps through the tokens, changing ``weights`` and ``squares`` in place."""
    for at in range(0, len(classes), STEP_TOKENS):
        gradient = np.zeros(weights.shape)
        for low in range(at, min(at + STEP_TOKENS, len(classes)), SCORED_TOKENS):
            own, target = features[:, low : low + SCORED_TOKENS], classes[low : low + SCORED_TOKENS]
            error = np.exp(class_odds(weights, own))
            error[target, np.arange(len(target))] -= 1
            for feature in own:
                for row, wrong in zip(gradient, error, strict=True):
                    row += np.bincount(feature, wrong, len(row))
        squares += gradient**2
        weights -= RATE * gradient / np.sqrt(squares)


def _trainer(weights: np.ndarray, class_of: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, squares, seen = weights.copy(), np.ones_like(weights), 0
        for batch in sliced(batches, "text", 1 << 19):
            found = tokens(batch.column("text"))
            gradient_steps(own, squares, context_features(found), class_of[found.endings])
            seen += len(found.hashes)
        if seen:
            change = (own - weights).astype(np.float16)
            rows = [row.tobytes() for row in change]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows)], ["part", "change"])

    return train


def _mean_change(part: pa.Table) -> pa.Table:
    total, n = 0.0, 0
    for change in part["change"]:
        total, n = total + np.frombuffer(change.as_buffer(), np.float16).astype(np.float32), n + 1
    return pa.table({"part": part["part"][:1], "change": pa.array([(total / n).astype(np.float32).tobytes()])})


def fit_classes(texts: DataFrame, mass: np.ndarray, class_of: np.ndarray) -> np.ndarray:
    """Train the class softmax on ``texts(doc, text)``; each document takes part in one round."""
    weights = np.zeros((CLASSES, (1 << BUCKET_BITS) + 1), np.float32)
    weights[:, -1] = np.log(np.maximum(mass, 1) / np.maximum(mass, 1).sum())
    for number in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("doc", "text"), F.lit(ROUNDS)) == number).select("text")
        changes = share.mapInArrow(_trainer(weights, class_of), "part int, change binary")
        # A part of the weights is one small row for each task; the sum of two rows is no larger than one.
        for row in changes.groupBy("part").applyInArrow(_mean_change, "part int, change binary").collect():
            weights[row.part] += np.frombuffer(row.change, np.float32)
    return weights


def _count_words(block: pa.Table) -> pa.Table:
    """The words of a block: how often each occurs in training documents, 0 if only in others."""
    hashes, endings, times = [], [], []
    for batch in sliced(iter(block.combine_chunks().to_batches()), "text"):
        found = tokens(batch.column("text"))
        trained = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), np.diff(found.first))
        own, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        hashes.append(own)
        endings.append(found.endings[at])
        times.append(np.bincount(which, trained, len(own)))
    own, at, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    count = np.bincount(which, np.concatenate(times), len(own)).astype(np.int64)
    number = np.full(len(own), block["block"][0].as_py())
    return pa.table({"block": number, "word": own.view(np.int64), "ending": np.concatenate(endings)[at], "n": count})


@dataclass
class Model:
    weights: np.ndarray
    class_of: np.ndarray  #: class of each ending
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def n_words(self) -> int:
        return int(self.class_words.sum())


def _scorer(model: Model) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(block: pa.Table, shared: pa.Table) -> pa.Table:
        own = _count_words(block) if block.num_rows else None
        if own is None:
            return pa.table({n: pa.array([], t) for n, t in zip(OUT_NAMES, OUT_TYPES, strict=True)})
        word, count = own["word"].to_numpy().view(np.uint64), own["n"].to_numpy().copy()
        count[np.searchsorted(word, shared["word"].to_numpy().view(np.uint64))] = shared["total"].to_numpy()
        size = model.class_tokens + SMOOTHING * (model.class_words + 1)
        whole = model.n_tokens + SMOOTHING * (model.n_words + 1)
        parts = []
        for batch in sliced(iter(block.combine_chunks().to_batches()), "text", 1 << 19):
            found = tokens(batch.column("text"))
            c = count[np.searchsorted(word, found.hashes)]
            kind = model.class_of[found.endings]
            features, odds = context_features(found), np.zeros(len(c))
            for at in range(0, len(c), SCORED_TOKENS):
                part = slice(at, at + SCORED_TOKENS)
                odds[part] = class_odds(model.weights, features[:, part])[kind[part], np.arange(len(kind[part]))]
            share = np.log10(c + SMOOTHING)
            sums = [np.add.reduceat(x, found.first[:-1]) for x in (c > 0, share - np.log10(whole), odds / np.log(10) + share - np.log10(size[kind]))]
            n = batch.num_rows
            columns = [batch.column("id"), batch.column("held_out"), np.diff(found.first), sums[0].astype(np.int64), np.full(n, model.n_tokens), sums[1], sums[2]]
            parts.append(pa.table(columns, OUT_NAMES))
        return pa.concat_tables(parts)

    return score


OUT_NAMES = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
OUT_TYPES = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]


def language_scores(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    The model learns from the documents for which the boolean column
    ``held_out`` is false or null. Tokens are the words, with A to Z in lower
    case, and one end token. ``base_score`` is the unigram score with 0.1 added
    to every count; ``score`` is the model's. ``n_known`` counts the tokens that
    occur in the training text, which has ``train_tokens``. A null or empty text
    has the end token alone; repeated rows count and score as often as they
    occur; ids may be null. Without training documents every token is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    everywhere = Window.partitionBy("word")
    counts = (
        dealt.groupBy("block").applyInArrow(_count_words, "block long, word long, ending int, n long")
        .withColumns({"total": F.sum("n").over(everywhere), "blocks": F.count("*").over(everywhere), "home": F.min("block").over(everywhere)})
    )
    folder = new_work_dir(spark, "word-counts")
    counts.write.parquet(folder)
    counts = spark.read.parquet(folder)
    known = F.sum(((F.col("home") == F.col("block")) & (F.col("total") > 0)).cast("long"))
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), known.alias("words")).toArrow()  # 65,536 rows at most
    mass, different = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
    mass[by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy()
    different[by_ending["ending"].to_numpy()] = by_ending["words"].to_numpy()
    class_of = equal_classes(mass)
    class_tokens = np.bincount(class_of, mass, CLASSES)
    weights = fit_classes(texts.where("not held_out").select(F.col("id").alias("doc"), "text"), class_tokens, class_of)
    model = Model(weights, class_of, class_tokens, np.bincount(class_of, different, CLASSES))
    shared = counts.where("blocks > 1").select("block", "word", "total")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_scorer(model), schema)


def equal_classes(mass: np.ndarray) -> np.ndarray:
    """A class for each ending: 0 for the end token, the others in order of the last byte with about equal mass."""
    words = mass.copy()
    words[0] = 0
    middle = np.cumsum(words) - words / 2
    class_of = 1 + np.minimum((CLASSES - 1) * middle / max(words.sum(), 1), CLASSES - 2).astype(np.int64)
    class_of[0] = 0
    return class_of
