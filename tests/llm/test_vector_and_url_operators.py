"""Vector and address operators against brute force, on small tables made up for these tests."""

from __future__ import annotations

import numpy as np

from wordloom.llm import exact_topk, url_filter, vector_dedup

INF = float("inf")


def odd_vectors() -> list[tuple]:
    random = np.random.default_rng(4)
    base = random.standard_normal((60, 8))
    near = np.repeat(base[:5], 20, axis=0) + 0.02 * random.standard_normal((100, 8))
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate([*base, *near, *base[:3]])]
    return rows + [(900, None, 1), (901, [0.0] * 8, 1), (902, [None] * 8, 1), (903, [INF] * 8, 0), (904, rows[0][1], None), rows[0]]


def test_groups_match_all_pairs(spark):
    rows = odd_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: (np.array(v), label) for i, v, label in rows if i < 900}
    links = {i: {j for j, (w, m) in usable.items() if j != i and m == label and v @ w >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w)} for i, (v, label) in usable.items()}
    group = {i: i for i, *_ in rows}
    for _ in group:
        for i, others in links.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    found = {r[0]: tuple(r[1:]) for r in vector_dedup.near_equal_vectors(frame).collect()}
    assert found == {i: (len(links.get(i, ())), group[i], group[i] == i) for i in group}


def test_trees_with_several_leaves_find_planted_links(spark):
    """6,000 made-up vectors of one label, a third of them near copies of others."""
    random = np.random.default_rng(12)
    base = random.standard_normal((4_000, 16))
    copies = base[:2_000] + 0.1 * random.standard_normal((2_000, 16))
    unit = np.concatenate([base, copies])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= vector_dedup.SIMILARITY
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = dict(vector_dedup.near_equal_vectors(frame).select("vec_id", "n_links").collect())
    links = linked.sum(axis=1)
    assert len(unit) > 4 * vector_dedup.LEAF and links.sum() > 2_000
    assert all(found[i] <= n for i, n in enumerate(links.tolist()))
    assert sum(found.values()) >= 0.99 * links.sum()


def test_top_products_match_a_full_sort(spark):
    random = np.random.default_rng(9)
    vectors = {i: random.integers(-3, 4, 4).astype(float).tolist() for i in range(200)}
    frame = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    found = sorted(map(tuple, exact_topk.top_products(frame.filter("id % 20 = 0"), frame, 5).collect()))
    expected = []
    for i in range(0, 200, 20):
        scores = sorted((-int(np.dot(vectors[i], v)), j) for j, v in vectors.items() if j != i)
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)]
    assert found == sorted(expected)


def test_few_candidates_are_all_returned(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-4.0])], "id long, vector array<double>")
    assert exact_topk.top_products(frame.filter("id = 0"), frame, 5).count() == 2
    assert exact_topk.top_products(frame.limit(0), frame, 5).count() == 0


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    pages = [
        (1, "http://a.example.com/x", "<LINK REL='canonical' href='https://b.example.com/de/1'>"),
        (2, "https://b.example.com/de/1#t", None), (3, "http://c.net/", "<meta http-equiv=refresh content='0; URL=/y'>"),
        (4, "http://c.net/y", "<link href=//a.example.com/x rel=canonical>"), (5, None, None), (6, "nohost", ""),
        (7, "HTTP://Q.ORG/A?x#y", "<link rel='canonical' href='http://c.net/y'>"), (8, "http://other.net/", ""), (8, "http://other.net/", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    found = sorted(map(tuple, url_filter.judge_pages(frame, rules).collect()), key=str)
    assert found == sorted([
        (1, "a.example.com", "/x", None, "block"), (2, "b.example.com", "/de/1", "com/de/", "block"), (3, "c.net", "/", None, "block"),
        (4, "c.net", "/y", None, "block"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "q.org", "/A", "org/", "allow"),
        (8, "other.net", "/", None, "allow"), (8, "other.net", "/", None, "allow"),
    ], key=str)
    assert url_filter.judge_pages(frame.limit(0), rules).count() == 0
