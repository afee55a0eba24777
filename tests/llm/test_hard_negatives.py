"""Hard negatives against a comparison of all rows.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, tree string"


def direct(rows, anchor, positives=5, negatives=3, window=(50, 95)):
    own = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            new = (label, tuple(math.floor(256 * float(np.float32(x))) for x in v))
            own[i] = min(own.get(i, new), new)
    out = set()
    for a in filter(anchor, own):
        score = {i: sum(x * y for x, y in zip(own[a][1], v, strict=True)) for i, (_, v) in own.items() if i != a and len(v) == len(own[a][1])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if own[i][0] == own[a][0]][:positives]:
            fit = [i for i in order if own[i][0] != own[a][0] and window[0] * score[p] <= 100 * score[i] <= window[1] * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:negatives])}
    return out


def vectors(n, width=6, groups=12, seed=5):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(groups, width))
    return [(k, [float(np.float32(x)) for x in centres[k % groups] + r.normal(size=width) / 8], int(r.integers(3)), "x") for k in range(n)]


def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(H, "TREE_ROWS", 150)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 7)
    rows = vectors(400)
    rows += [(1000 + k, rows[3][1], k % 2, "x") for k in range(300)]  # many copies of one vector
    rows += [(2000, None, 1, None), (2001, [1.0] * 6, None, None), (2002, [], 1, None), (None, [1.0] * 6, 1, None),
             (2003, [None, *[1.0] * 5], 1, None), (2004, [float("nan"), *[1.0] * 5], 1, None), (2005, [float("-inf"), *[1.0] * 5], 1, None),
             (2010, [0.0] * 6, 1, None), (2020, [1.0, 2.0], 1, None), (2021, [1.0, 2.0], 1, None), (2022, [0.7, 1.5], 2, None), rows[10], rows[10],
             (20, rows[1][1], 0, None), (2030, [1e30] * 6, 1, None)]
    found = H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert {tuple(r) for r in found} == direct([r for r in rows if r[0] != 2030], lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    for rows in ([], vectors(5)):
        assert H.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(False)).collect() == []


def test_nodes_cover_their_rows():
    points = np.array([v for _, v, *_ in vectors(3000)])
    order, nodes = H.cover_tree(points)
    sphere, _ = H.on_sphere(points)
    assert sorted(order) == list(range(3000))
    covered = np.zeros(3000, int)
    for node in nodes:
        rows = order[node["first"] : node["end"]]
        assert (np.arccos(np.clip(sphere[rows] @ sphere[node["centre"]], -1, 1)) <= node["angle"] + 1e-6).all()
        covered[rows] += node["leaf"]
    assert (covered == 1).all()


def test_the_search_leaves_out_most_rows_where_vectors_form_groups():
    rows = vectors(8000, width=16, groups=60)
    points, ids = np.floor(256 * np.array([v for _, v, *_ in rows])), np.arange(8000)
    labels = np.array([label for *_, label, _ in rows])
    tree = H.TreeSearch(ids, labels, points, *H.cover_tree(points))
    some, wide = slice(0, 80), np.full(80, np.inf)
    tree.best(5, ids[some], labels[some], points[some], True, -wide, wide)
    assert tree.rows_read < 0.25 * 80 * 8000


def test_no_side_of_a_join_is_sent_to_the_driver(spark):
    rows = spark.range(200).selectExpr("id AS vec_id", "id % 3 AS label", "array(float(id % 7), float(id % 5), 1F) AS embedding")
    found = H.mine_hard_negatives(rows, rows["vec_id"] % 50 == 0)
    assert found.count() > 0 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
