"""Quality classifier with hierarchical empirical Bayes over hosts and paths.

A logistic model gives each document its own evidence: which words and word
beginnings it holds, and how its text looks (capitals, symbols, repeated
words). The evidence of all documents is then averaged by path and by host. A
site's average says how much its documents can be trusted, but little where few
documents are known, so it is shrunk: a path towards its host, a host towards
the whole corpus. How strongly follows from how much sites differ beyond
chance, estimated from the same grouped sums. A document's score combines its
own evidence with the shrunken average of its path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.llm.text import buffers, lowered, mix, sliced, words
from wayfarer.operators.joins import join_lookup
from wayfarer.session import checkpointed

#: Labelled documents that the evidence model is fitted on at most, drawn by a hash of the id.
TRAINING_DOCUMENTS = 12_000
FEATURE_BITS = 18
PREFIX_BYTES = 5
STYLE_BINS = 8
#: A feature is used if its accepted documents are more standard deviations than this from the expected number.
TELLING = 4.5
RIDGE = 1e-4


def document_features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of every text, each once: (row, feature), ordered by row; of the ``wanted`` features if given."""
    lower = lowered(column.fill_null(""))
    found = words(lower)
    counts = found.counts()
    row = np.repeat(np.arange(len(counts)), counts)
    whole = found.hashes()
    stems = type(found)(found.data, found.starts, np.minimum(found.starts + PREFIX_BYTES, found.ends), found.first).hashes()
    raw, at = buffers(column)
    size = np.maximum(np.diff(at), 1)

    def share(hits: np.ndarray, ends: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(hits)])
        return (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(total, 1)

    repeated = np.zeros(len(whole), bool)
    repeated[1:] = (whole[1:] == whole[:-1]) & (row[1:] == row[:-1])
    symbols = (raw > 32) & (raw < 127) & ~((raw >= 48) & (raw <= 57)) & ~((raw | 32) >= 97) & (raw != 44) & (raw != 46)
    styles = [
        share((raw >= 65) & (raw <= 90), at, size),
        share(symbols, at, size),
        share((raw >= 48) & (raw <= 57), at, size),
        share(repeated, found.first, counts),
        np.minimum(np.log2(counts + 1) / 16, 1),
    ]
    codes = [mix(whole, 11), mix(stems, 12)]
    rows = [row, row]
    for k, value in enumerate(styles):
        level = np.minimum(np.sqrt(value) * STYLE_BINS, STYLE_BINS - 1).astype(np.uint64)
        codes.append(mix(level + np.uint64(100 * (k + 1)), 13))
        rows.append(np.arange(len(counts)))
    bits = np.uint64(FEATURE_BITS)
    row, code = np.concatenate(rows), np.concatenate(codes) >> np.uint64(64 - FEATURE_BITS)
    if wanted is not None:
        kept = wanted[code.astype(np.int32)]
        row, code = row[kept], code[kept]
    packed = np.unique((row.astype(np.uint64) << bits) | code)
    return (packed >> bits).astype(np.int64), (packed & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32)


def fit_logistic(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 100) -> np.ndarray:
    """Weights of a logistic model over binary features; the last weight is the bias.

    Only features whose rate among accepted documents differs from the overall
    rate by more than chance explains are used, so that the many rare words of
    long texts do not drown the few that tell. Adaptive gradient steps over the
    whole sample, the two classes weighted equally.
    """
    n, size = len(labels), 1 << FEATURE_BITS
    weights = np.zeros(size + 1)
    accepted = labels.sum()
    if not 0 < accepted < n:
        weights[-1] = 10.0 if accepted or not n else -10.0
        return weights
    rate = accepted / n
    seen = np.bincount(features, minlength=size)
    good = np.bincount(features, labels[rows], size)
    telling = np.abs(good - rate * seen) > TELLING * np.sqrt(rate * (1 - rate) * np.maximum(seen, 1))
    chosen = np.flatnonzero(telling)
    place = np.cumsum(telling) - 1
    used = telling[features]
    rows, features = rows[used], place[features[used]]
    small = np.zeros(len(chosen) + 1)
    squares = np.full_like(small, 1e-8)
    balance = np.where(labels > 0, 0.5 / accepted, 0.5 / (n - accepted))
    for _ in range(steps):
        margin = np.bincount(rows, small[features], n) + small[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels) * balance
        gradient = np.bincount(features, error[rows], len(small)) + RIDGE * small
        gradient[-1] = error.sum()
        squares += gradient**2
        small -= 0.3 * gradient / np.sqrt(squares)
    weights[chosen] = small[:-1]
    weights[-1] = small[-1]
    return weights


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        row, feature = document_features(batch.column(1))
        offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["accepted", "features"])


def fit_evidence(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Fit the document model on a sample of at most TRAINING_DOCUMENTS labelled documents.

    ``labels(<id_col>, accepted)`` says which documents are good. Ids or labels
    that are null are left out; of several labels for an id, the worse counts.
    Without labels, or with one kind only, the model follows the majority.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col("accepted").cast("int").alias("accepted")).dropna()
        .groupBy("id").agg(F.min("accepted").alias("accepted"))
        .orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = texts.select("accepted", "text").mapInArrow(_feature_batches, "accepted int, features array<int>").toArrow()
    lists = sample["features"].combine_chunks()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return fit_logistic(rows, lists.flatten().to_numpy(zero_copy_only=False), sample["accepted"].to_numpy().astype(float))


def _scorer(weights: np.ndarray, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    used = np.flatnonzero(weights[:-1]).astype(np.int32)
    values, bias = weights[used], weights[-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << FEATURE_BITS)
        table[used] = values
        for batch in sliced(batches, text_col):
            row, feature = document_features(batch.column(text_col), table != 0)
            evidence = np.bincount(row, table[feature], batch.num_rows) + bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(evidence)], [*batch.schema.names, "_evidence"])

    return score


def with_evidence(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """All columns and ``_evidence``: the log odds that the text alone gives for a good document."""
    schema = T.StructType([*docs.schema.fields, T.StructField("_evidence", T.DoubleType())])
    return docs.mapInArrow(_scorer(weights, text_col), schema)


def prior_strength(groups: DataFrame, parent: list[str]) -> float:
    """How many documents a parent's average counts for, by the method of moments.

    ``groups(n, good)`` holds the size and the expected number of good
    documents of each site; sites with the same ``parent`` columns are compared
    with their common average. Sites that differ no more than chance explains
    give a strength so great that all take over the parent's average.
    """
    rate = F.col("good") / F.col("n")
    families = groups.groupBy(*parent).agg(
        F.sum("n").alias("size"), F.sum("good").alias("sum"), F.count("*").alias("k"),
        F.sum(F.pow("n", F.lit(2.0))).alias("squares"), F.sum(F.col("good") * rate).alias("spread"),
    ).where("size > 0")
    mean = F.col("sum") / F.col("size")
    noise = mean * (1 - mean)
    total, chance, seen, weight = families.agg(
        F.sum(F.col("size") * noise) / F.sum("size"), F.sum((F.col("k") - 1) * noise),
        F.sum(F.col("spread") - F.col("sum") * mean), F.sum(F.col("size") - F.col("squares") / F.col("size")),
    ).first()
    if not total or total <= 0 or weight <= 0 or seen <= chance:
        return 1e12
    return min(max(total * weight / (seen - chance) - 1, 1.0), 1e12)


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def quality_scores(
    docs: DataFrame, weights: np.ndarray, host_col: str = "source", path_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs`` with evidence, host_rate, path_rate, score and accepted.

    ``evidence`` is the log odds by the text alone, ``host_rate`` and
    ``path_rate`` are the shrunken shares of good documents on the host and on
    the path within it, and ``score`` is the probability of a good document
    when both kinds of document are equally likely in the corpus as a whole;
    0.5 and more is accepted. A null host or path is a site of its own; an empty
    or null text has only its site to go by and the evidence of having no words.
    """
    site = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in (host_col, path_col)]
    keyed = docs.withColumns({"_host": site[0], "_path": site[1]})
    expected = F.sum(1 / (1 + F.exp(-F.col("_evidence"))))
    slim = keyed.select("_host", "_path", F.col(text_col))
    paths = with_evidence(slim, weights, text_col).groupBy("_host", "_path").agg(F.count("*").alias("n"), expected.alias("good"))
    paths = checkpointed(paths)
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    mean = min(max((good or 0.5) / (total or 1), 1e-6), 1 - 1e-6)
    m_host, m_path = prior_strength(hosts, []), prior_strength(paths, ["_host"])
    hosts = hosts.select("_host", ((F.col("good") + m_host * mean) / (F.col("n") + m_host)).alias("_host_rate"))
    shrunk = (F.col("good") + m_path * F.col("_host_rate")) / (F.col("n") + m_path)
    rates = paths.join(hosts, "_host").select("_host", "_path", "_host_rate", shrunk.alias("_path_rate"))
    logit = F.col("_evidence") + _log_odds(F.col("_path_rate")) - _log_odds(F.lit(mean))
    out = [c for c in docs.columns if c not in ("evidence", "host_rate", "path_rate", "score", "accepted")]
    # Sites are few beside documents, so their rates go to the texts, not the texts to them.
    return join_lookup(with_evidence(keyed, weights, text_col), rates, ["_host", "_path"]).select(
        *out,
        F.col("_evidence").alias("evidence"),
        F.col("_host_rate").alias("host_rate"),
        F.col("_path_rate").alias("path_rate"),
        (1 / (1 + F.exp(-logit))).alias("score"),
        (logit >= 0).alias("accepted"),
    )
