"""Operators over documents against plain implementations, on rows made up for the tests."""

import hashlib
import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wayfarer.llm import decontamination, licenses, maxent, near_duplicates, packing, quality, repeats, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n, stem=""):
    return " ".join(stem + "".join(rng.choice("aeioudtnrs") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    passage = prose(rng, 60)
    texts = [prose(rng, rng.randint(30, 200)) for _ in range(40)]
    texts += [f"{prose(rng, 20)}\n{passage}\n{prose(rng, 20)}" for _ in range(8)]
    original = prose(rng, 300)
    for _ in range(6):
        changed = original.split()
        changed[rng.randrange(300)] = "changed"
        texts.append(" ".join(changed))
    texts += [texts[0], texts[0], "", None, "é" * 150, "ab " * 200, "one two three", prose(rng, 3000), "x" * 5000]
    made = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[1], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def kept_by_brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        out[doc_id] = (len(raw), sum(gone), spans, hashlib.sha256(rest).hexdigest())
    return out


@pytest.mark.parametrize("hot", [2000, 2])
def test_repeats_match_brute_force(docs, rows, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    found = repeats.without_repeats(docs.where("doc_id is not null")).withColumn("sha", F.sha2("kept", 256)).collect()
    expected = kept_by_brute_force(rows)
    assert len(found) == sum(r[0] is not None for r in rows)
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, r.sha) == expected[r.doc_id]


def test_repeats_keep_rows_without_id_and_other_columns(docs, rows, no_docs):
    found = repeats.without_repeats(docs.withColumn("kept", F.lit("clash")))
    assert found.count() == len(rows) and "lang" in found.columns
    assert repeats.without_repeats(no_docs).count() == 0


def test_shards_of_repeats_are_shared_out_evenly(docs, monkeypatch):
    def one_row(shard):
        return pa.table({"key": [0], "start": [0], "windows": [shard.num_rows]})

    monkeypatch.setattr(repeats, "_resolve", one_row)
    monkeypatch.setattr(repeats, "SHARD_PIECES", 25)
    keyed = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_key", F.xxhash64("doc_id", "_text"))
    shards = repeats.repeated_runs(keyed, "doc_id").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(shards) == 8 and len({r["count"] for r in shards}) == 1 and shards[0]["count"] > 1


def test_near_duplicate_classes(docs, no_docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {found[i].class_id for i in range(48, 54)} == {48}
    assert found[54].class_id == found[55].class_id == found[0].class_id == 0
    assert found[56].class_id == found[57].class_id == 56
    assert all(found[i].class_id == i for i in range(1, 48))
    assert None not in found and len(found) == 63
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_dart_signatures_agree_as_often_as_sets_are_similar():
    import numpy as np

    rng = np.random.default_rng(1)
    common, own = rng.integers(0, 2**63, 300, dtype=np.uint64), rng.integers(0, 2**63, 200, dtype=np.uint64)
    elements = np.concatenate([common, own[:100], common, own[100:]])
    weights = np.tile(np.linspace(0.5, 3, 400), 2)
    signed = near_duplicates.dart_signatures(np.repeat([0, 1], 400), elements, weights, 2, 4096)
    shared, alone = weights[:300].sum(), weights[300:400].sum()
    assert abs((signed[0] == signed[1]).mean() - shared / (shared + 2 * alone)) < 0.03


def test_contaminated_documents_match_brute_force(spark, docs, rows):
    long = rows[61][1].split()
    items = [(1, " ".join(long[500:530])), (2, "never seen words in any text at all"), (3, rows[2][1]), (4, ""), (5, None), (6, "one two three"),
             (7, " ".join(long[10:30] + ["new"] * 3 + long[2000:2030]))]
    found = decontamination.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string"))

    def runs(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    expected = {(d[0], i) for d in rows for i, t in items if runs(t) and len(runs(t) & runs(d[1])) >= 0.8 * len(runs(t))}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 4
    assert decontamination.contaminated_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_packing_places_every_token_once(docs, rows, no_docs):
    lengths = packing.word_lengths(docs)
    packed = packing.pack_sequences(lengths, capacities=(64, 128, 256)).collect()
    expected, placed = Counter(), Counter()
    for r in lengths.collect():
        expected[r.doc_id] += r.n_tokens
    for s in packed:
        assert s.n_tokens == sum(p.length for p in s.segments) <= s.capacity
        assert s.capacity == min(c for c in (64, 128, 256) if c >= s.n_tokens)
        for p in s.segments:
            placed[p.doc_id] += p.length
    assert placed == expected and len({s.sequence_id for s in packed}) == len(packed)
    assert packing.pack_sequences(packing.word_lengths(no_docs)).count() == 0


def test_texts_are_measured_and_packed_in_one_python_step(docs):
    packed = packing.pack_texts(docs)
    assert packed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert packed.collect() == packing.pack_sequences(packing.word_lengths(docs)).collect()


def test_license_notices(spark):
    texts = ["Some words. Released under the MIT License. More", "Licensed under CC BY-NC 4.0.\nText", "This work is licensed under the GNU General Public License, version 2.",
             "A driving license is needed here.", "", None, "Licensed under the Apache License, Version 2.0, as ever."]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {0: "MIT", 1: "CC-BY-NC-4.0", 2: "GPL-2.0", 6: "Apache-2.0"}
    assert {r.doc_id: r.differences for r in found}[6] == "+as +ever"


def test_full_license_notices_in_one_paragraph_or_wrapped():
    apache = 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions:"
    )
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    for text, name in [(apache, "Apache-2.0"), (mit, "MIT"), (gpl, "GPL-3.0"), (gpl.replace("GNU", "GNU Affero"), "AGPL-3.0")]:
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(text, 60))
        for own in (text, wrapped, f"Some words before. {text} And more after."):
            assert [found[2] for found in licenses.notices(own)] == [name]


def test_short_license_statements():
    stated = {"Released under MIT.": ["MIT"], "GPLv3 or later": ["GPL-3.0"], "Licensed under MIT or Apache-2.0": ["Apache-2.0", "MIT"],
              "He left MIT without a license.": [], "Die License mit allem": [], "It needs Apache 2.0 or later.": []}
    assert {text: sorted(found[2] for found in licenses.notices(text)) for text in stated} == stated


def test_token_counts_match_a_unigram_tokenizer(docs, rows):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [p for p in token_counts.read_vocabulary()]
    reference = Tokenizer(models.Unigram([("<unk>", -1e6), *vocabulary], 0, False))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    expected = {r[0]: len(reference.encode(r[1] or "").ids) for r in rows if r[0] is not None}
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs.where("doc_id is not null"), vocabulary).collect()}
    assert found == expected


def test_unknown_characters_count_as_bytes():
    counts = token_counts.WordCounts([("▁", -1.0), ("a", -1.0), ("▁a", -2.0)])
    assert counts.count("▁a") == 1  # on a tie the longer piece stays
    assert counts.count("▁aé") == 3 and counts.count("▁") == 1 and counts.tokens(None) == 0


def test_language_scores_match_plain_unigram_counts(docs, rows, no_docs):
    found = maxent.language_scores(docs.withColumn("held", F.col("doc_id") % 5 == 0), "held")

    def split(text):
        return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [None]

    counts = Counter(t for r in rows if r[0] is None or r[0] % 5 for t in split(r[1]))
    total = sum(counts.values())
    expected = {r[0]: sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in split(r[1])) for r in rows if r[0] is not None}
    for r in found.collect():
        assert r.train_tokens == total and math.isfinite(r.score)
        if r.doc_id is not None:
            assert r.base_score == pytest.approx(expected[r.doc_id], rel=1e-9)
    assert maxent.language_scores(no_docs.withColumn("held", F.lit(False)), "held").count() == 0


def test_quality_separates_labelled_kinds_and_shrinks_sparse_sites(spark):
    rng = random.Random(4)
    texts = [(i, prose(rng, 80, "junk" if i % 3 == 0 else ""), "en", f"s{i % 5}" if i else "rare", 0) for i in range(600)]
    made = spark.createDataFrame(texts + [(600, None, None, None, None)], SCHEMA)
    labels = made.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).alias("accepted"))
    scored = quality.quality_scores(made, quality.fit_evidence(made, labels)).collect()
    assert len(scored) == 601
    held_out = [r.accepted == (r.doc_id % 3 != 0) for r in scored if 400 <= r.doc_id < 600]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert 0.2 < next(r.host_rate for r in scored if r.source == "rare") < 0.8
    empty = quality.quality_scores(made.limit(0), quality.fit_evidence(made, labels.limit(0)))
    assert empty.count() == 0


def test_paths_are_compared_with_their_host(spark):
    """Hosts differ in both tables; only in the second do the paths of a host differ as well."""
    alike = [(f"h{h}", f"p{p}", 400, 400 * (0.2 + 0.6 * (h % 2))) for h in range(6) for p in range(5)]
    mixed = [(h, p, n, n * (0.2 + 0.6 * (i % 2))) for i, (h, p, n, _) in enumerate(alike)]
    strengths = []
    for rows in (alike, mixed):
        sites = spark.createDataFrame(rows, "host string, path string, n long, good double")
        strengths.append(quality.prior_strength(sites, ["host"]))
        assert quality.prior_strength(sites.where("n < 0"), ["host"]) == 1e12
    n, good = np.array([r[2] for r in mixed]).reshape(6, 5), np.array([r[3] for r in mixed]).reshape(6, 5)
    mean = good.sum(1) / n.sum(1)
    noise = mean * (1 - mean)
    between = ((n * (good / n - mean[:, None]) ** 2).sum() - 4 * noise.sum()) / (n.sum(1) - (n**2).sum(1) / n.sum(1)).sum()
    assert strengths[0] == 1e12 and math.isclose(strengths[1], max((noise * n.sum(1)).sum() / n.sum() / between - 1, 1.0))
    hosts = spark.createDataFrame([(f"h{i}", 1000, 1000 * r) for i, r in enumerate((0.4, 0.5, 0.6))], "host string, n long, good double")
    assert 20 < quality.prior_strength(hosts, []) < 30
