"""Near-duplicate classes against all pairs compared, on made-up texts that share boilerplate or an original."""

import random
from collections import Counter

import pytest

from wayfarer.llm import components, near_duplicates


def classes_by_all_pairs(texts, threshold=0.8):
    """The smallest id that each text is connected to by links of weighted Jaccard similarity."""
    bags = {}
    for i, text in texts.items():
        found = text.lower().split()
        bags[i] = Counter(tuple(found[k : k + 5]) for k in range(max(len(found) - 4, min(len(found), 1))))
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and (bags[a] == bags[b] or (bags[a] & bags[b]).total() >= threshold * (bags[a] | bags[b]).total()):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in texts}


def word(rng):
    return "".join(rng.choice("abcdefghij") for _ in range(6))


def boilerplate_pairs(rng):
    """Pairs above the threshold among texts that are all 0.76 alike."""
    plate = [word(rng) for _ in range(260)]
    for _ in range(60):
        own = [word(rng) for _ in range(40)]
        yield " ".join(plate + own)
        yield " ".join(plate + own[:22] + [word(rng) for _ in range(18)])


def edited_copies(rng):
    """Copies of one original with one to twelve words changed: many are linked through less edited ones only."""
    original = [word(rng) for _ in range(200)]
    for _ in range(220):
        copy = list(original)
        for place in rng.sample(range(200), rng.randint(1, 12)):
            copy[place] = word(rng)
        yield " ".join(copy)


@pytest.mark.parametrize("made", [boilerplate_pairs, edited_copies])
def test_no_link_is_lost(spark, made):
    texts = dict(enumerate(made(random.Random(6))))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == classes_by_all_pairs(texts)


def test_pair_is_found_among_many_fragments_of_what_it_shares(spark):
    """Two texts share one notice, of which many short fragments have fewer words of their own (all made up)."""
    rng = random.Random(3)
    notice = [word(rng) for _ in range(250)]
    texts = [" ".join(notice[k : k + 54] + [word(rng) for _ in range(4)]) for k in range(0, 250, 50) for _ in range(20)]
    texts += [" ".join(notice + [word(rng) for _ in range(25)]) for _ in range(2)]
    docs = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    links = near_duplicates._links_by_rare_runs(docs, docs.selectExpr("id", "id AS class"), 0.8)
    assert (100, 101) in {(r.a, r.b) for r in links.collect()}


def test_few_links_go_through_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "FEW_TASKS", 2)
    links = spark.createDataFrame([(k, k + 1) for k in range(30) if k % 10 != 9], "a long, b long").repartition(12)
    found = components.connected_components(links)
    assert found.rdd.getNumPartitions() <= 2
    expected = {k: k // 10 * 10 for k in range(30)}
    assert dict(found.collect()) == expected
    monkeypatch.setattr(components, "FEW_LINKS", 0)
    assert dict(components.connected_components(links).collect()) == expected
