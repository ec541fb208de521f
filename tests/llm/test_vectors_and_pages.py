import math

import numpy as np
import pyarrow as pa

from wayfarer.llm import main_text, nearest


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.normal(size=8).astype("float32")]) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, []), (303, [1.0, None] * 4), (304, [math.nan] * 8), (305, [1.0, 2.0]), (None, vectors[1][1]), vectors[5]]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for r in nearest.top_matches(df, df.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in vectors if i is not None and i <= 300}
    assert set(found) == {0, 50, 100, 150, 200, 250, 300}
    for q, ranks in found.items():
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [ranks[k] for k in range(1, 6)] == [(i, -s) for s, i in best]
    blocks = nearest.top_matches(df, df.where("vec_id % 50 = 0"), query_block=2)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in blocks.collect()} == {(q, k): v for q, ranks in found.items() for k, v in ranks.items()}
    assert nearest.top_matches(df.limit(0), df.limit(0)).count() == 0


def test_search_keeps_the_best_across_batches():
    """However many batches its vectors come in, a task returns k rows a query; ids repeat and scores tie."""
    rng = np.random.default_rng(3)
    ids, vectors = rng.integers(0, 400, 600), rng.integers(-3, 4, (600, 4)) / 256
    queries = np.arange(7), np.floor(rng.integers(-3, 4, (7, 4)).astype(float))
    scores = {}
    for i, v in zip(ids.tolist(), np.rint(vectors @ queries[1].T * 256).astype(int), strict=True):
        scores[i] = np.maximum(scores.get(i, v), v)
    expected = [(q, i, int(scores[i][q])) for q in range(7) for i in sorted(scores.keys() - {q}, key=lambda i: (-scores[i][q], i))[:5]]
    for size in (600, 50, 1):
        batches = [pa.record_batch([pa.array(ids[at : at + size]), pa.array(vectors[at : at + size].tolist())], ["id", "vector"]) for at in range(0, 600, size)]
        (found,) = nearest._searcher([queries], 5)(iter(batches))
        assert list(zip(*(c.to_pylist() for c in found.columns), strict=True)) == expected


def test_queries_meet_groups_of_vectors_together_and_leave_out_far_ones(monkeypatch):
    rng = np.random.default_rng(4)
    centres = np.concatenate([np.eye(4), -np.eye(4)])
    vectors = np.floor(256 * (9 * np.repeat(centres, 256, axis=0) + rng.normal(size=(2048, 4))))
    ids, asked, compared = np.arange(2048), np.arange(0, 2048, 8), []
    plain = nearest.inner_products
    monkeypatch.setattr(nearest, "inner_products", lambda v, q: compared.append(v.size * q.size // 16) or plain(v, q))
    batch = pa.record_batch([pa.array(ids), pa.array((vectors / 256).tolist())], ["id", "vector"])
    (found,) = nearest._searcher([(asked, vectors[asked])], 5)(iter([batch]))
    products = (vectors[asked] @ vectors.T).astype(int)
    best = [(q, i, products[row, i]) for row, q in enumerate(asked) for i in np.lexsort((ids, -products[row])) if i != q]
    expected = [x for at in range(0, len(best), 2047) for x in best[at : at + 5]]
    assert list(zip(*(c.to_pylist() for c in found.columns), strict=True)) == expected
    assert len(compared) < len(asked) and sum(compared) < len(asked) * len(ids) / 2


def test_scores_of_very_long_vectors_are_exact_or_the_limit():
    vectors = np.array([[1.0, 2.0], [3.0, -1.0], [2.0**40, 3.0], [-(2.0**40), 5.0], [2.0**30, 2.0**22 + 1]])
    batch = pa.record_batch([pa.array(range(5)), pa.array((vectors / 256).tolist())], ["id", "vector"])
    (found,) = nearest._searcher([(np.arange(5), vectors)], 9)(iter([batch]))
    exact = [[sum(int(a) * int(b) for a, b in zip(v, q, strict=True)) for v in vectors] for q in vectors]
    scores = [[max(min(x, (1 << 63) - 1), -(1 << 63)) for x in row] for row in exact]
    expected = [(q, i, scores[q][i]) for q in range(5) for i in sorted(set(range(5)) - {q}, key=lambda i: (-scores[q][i], i))]
    assert list(zip(*(c.to_pylist() for c in found.columns), strict=True)) == expected


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li></ul></nav>"
        "<div class='ad'>Buy this, now.</div><article><h1>A &amp; B</h1><p>First   paragraph,\nwith <b>bold</b> text.<br><p>Second one.</p>"
        "<script>var x = '</p>';</script></article><div class='comments'><p>I disagree, strongly.</p></div><footer>&copy; us</footer>"
    )
    pages = [(1, "u", page), (2, "v", ""), (3, None, None), (4, "w", "<<<>broken <p"), (None, "x", page)]
    found = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"), main_text.fit_page_model()).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[None] == "A & B\nFirst paragraph, with bold text.\nSecond one."
    assert texts[2] == texts[3] == "" and all(r.n_chars == len(r.text) for r in found)


def test_main_text_of_pages_without_end_of_head(spark):
    article = "<article><h1>Title</h1><p>First paragraph, with some text.</p><p>Second one, with more.</p></article>"
    head = "<html>\n<head>\n<meta charset=utf-8><title>T</title><script>var x = '<div>no text</div></head>';</script><style>p{}</style>\n"
    pages = [(i, "u", head + middle + article) for i, middle in enumerate(["</head><body>", "<body>", ""])]
    found = main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"), main_text.fit_page_model()).collect()
    assert [r.text for r in found] == ["Title\nFirst paragraph, with some text.\nSecond one, with more."] * 3


def test_page_model_on_unseen_example_pages():
    model, rng = main_text.fit_page_model(), np.random.default_rng(123)
    right = total = 0
    for _ in range(150):
        elements, runs = main_text.read_page(main_text.example_page(rng))
        stays = main_text.chosen(elements, model.trees.log_odds(main_text.describe(elements, model.meaning)))
        assert all(stays[e.parent] or not stays[i] for i, e in enumerate(elements) if i)
        right += sum(stays[owner] == ("m" in text) for owner, text in runs)
        total += len(runs)
    assert right >= 0.98 * total
