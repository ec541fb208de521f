"""Exact copies, lexical search and word runs against plain implementations, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import exact_copies, lexical_search, queries, word_runs

SCHEMA = "doc_id long, text string, id string, bag string, chunk long, runs string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 5))) for _ in range(60)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[0]] * 30 + [texts[1].replace(" ", "\n\t "), f" {texts[1]}", texts[1].upper()]
    texts += ["", None, None, " ", "\t\n", "!?", "a-b_c 1,2", "x" * 5000, " ".join(rng.choices(vocabulary, k=20000))]
    texts += ["again and " * 40, "a " * 12, "a " * 11, " ".join(vocabulary[:9] * 3)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    made = [(i - 3, t, "x", "y", 0, None) for i, t in zip(order, texts)]
    return [*made, (None, texts[0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_golomb_codes_round_trip():
    for n, span in [(0, 10), (1, 1), (1, 1 << 44), (300, 300), (5000, 1 << 44)]:
        values = np.unique(np.random.default_rng(n).integers(0, span, n))
        rest_bits, code = exact_copies.golomb_encode(values, span)
        assert (exact_copies.golomb_decode(len(values), rest_bits, code) == values).all()


@pytest.mark.parametrize(("bits", "chunk", "owned"), [(44, 1 << 16, 1 << 23), (5, 7, 20)])
def test_exact_copies(docs, rows, monkeypatch, bits, chunk, owned):
    """Short fingerprints raise many false alarms, small chunks and ranges need many messages: nothing changes."""
    monkeypatch.setattr(exact_copies, "FINGERPRINT_BITS", bits)
    monkeypatch.setattr(exact_copies, "CHUNK", chunk)
    monkeypatch.setattr(exact_copies, "OWNED", owned)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    found = [tuple(r) for r in exact_copies.exact_copies(docs).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_exact_copies_of_repeated_rows_and_of_none(spark, no_docs):
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    found = sorted(tuple(r)[:4] for r in exact_copies.exact_copies(twice).collect())
    assert found == [(1, 1, 2, True), (2, 2, 1, True)]
    assert exact_copies.exact_copies(no_docs).count() == 0


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(rows, items, k):
    bags = [(r[0], Counter(terms(r[1]))) for r in rows]
    documents, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(t for _, bag in bags for t in bag)
    for item_id, text in items.items():
        scores = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * documents // total
            weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) for t in set(terms(text))}
            score = sum(w * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t, w in weights.items() if bag[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize(("block", "cells"), [(1 << 20, 1 << 21), (40, 16)])
def test_lexical_search(spark, docs, rows, monkeypatch, block, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    items = {i: r[1] for i, r in enumerate(rows) if i % 9 == 0} | {900: None, 901: "", 902: "unseen", 903: "A-B"}
    asked = spark.createDataFrame([*items.items(), (None, "a")], "item_id long, text string")
    found = [tuple(r) for r in lexical_search.ranked_matches(docs, asked, 7).collect()]
    assert sorted(found) == sorted(ranked(rows, items, 7))


def test_lexical_search_without_rows(spark, docs, no_docs):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_matches(no_docs, asked).count() == 0
    assert lexical_search.ranked_matches(docs, asked.limit(0)).count() == 0


def runs_by_brute_force(words):
    """Every period tried at every place; of equal stretches the smallest period counts."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            begin = i
            while i < n - period and words[i] == words[i + period]:
                i += 1
            if i + period - begin >= max(12, 2 * period):
                found.setdefault((begin, i + period), period)
            i += 1
    return sorted((begin, end - begin, period) for (begin, end), period in found.items())


def test_runs_of_random_sequences():
    rng = random.Random(8)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            n = rng.choice([0, 1, 12, 40, 150])
            text = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(n)]
            begin = rng.randrange(n) if n else 0
            period = 1 + (n - begin) // rng.randint(2, 9)
            texts.append([text[i] if i < begin else text[begin + (i - begin) % period] for i in range(n)])
        first = np.cumsum([0, *map(len, texts)])
        symbols = np.array([100 * t + word for t, text in enumerate(texts) for word in text], np.int64)
        begin, end, period = word_runs.runs(symbols, first)
        expected = [(b + first[t], n, p) for t, text in enumerate(texts) for b, n, p in runs_by_brute_force(text)]
        assert list(zip(begin, end - begin, period)) == expected


def test_repeating_runs_of_documents(docs, rows, no_docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = runs_by_brute_force(words) if len(words) < 1000 else []
        gone = {i for begin, length, period in found for i in range(begin + period, begin + length)}
        return len(words), found, " ".join(w for i, w in enumerate(words) if i not in gone)

    found = [
        (r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed)
        for r in word_runs.repeating_runs(docs).collect()
    ]
    assert sorted(found, key=repr) == sorted(((r[0], *expected(r[1])) for r in rows), key=repr)
    assert word_runs.repeating_runs(no_docs).count() == 0


def test_run_digests(spark):
    """Two runs of equal length: the first counts."""
    text = f"{'a b ' * 8}{'c d e f ' * 4}end"
    got = queries.run_digests(spark.createDataFrame([(1, text), (2, "one")], "doc_id long, text string"))
    one, none = got.orderBy("doc_id").collect()
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("0,16,2\n16,16,4\n", "a b c d e f end", "", "one")]
    assert tuple(one) == (1, 2, 0, 16, 2, 8000, digest[0], digest[1])
    assert tuple(none) == (2, 0, None, None, None, None, digest[2], digest[3])
    assert got.schema["exponent_milli"].dataType.simpleString() == "bigint"
    assert got.where(F.col("n_runs") > 0).count() == 1
