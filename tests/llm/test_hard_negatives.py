"""Hard negatives, compared with a brute-force search of made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import hard_negatives
from ledgerlake.llm.hard_negatives import mine_hard_negatives, pack

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


def _made_up_vectors():
    """Vectors invented for the test: clusters, copies, ties and rows that take no part."""
    chosen = random.Random(3)
    centres = [[chosen.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + chosen.gauss(0, 0.1) for c in centres[i % 4]], chosen.randrange(3), "x") for i in range(400)]
    rows += [(1000 + i, rows[20][1], i % 3, None) for i in range(30)]
    rows += [(2000, None, 1, None), (2010, [1.0, None], 1, None), (2020, [math.nan] * 6, 1, None), (2030, [math.inf] * 6, 0, None),
             (2040, [0.5] * 6, None, None), (None, [0.5] * 6, 1, None), (2050, [0.9, -0.9], 2, None), (2060, [], 1, None)]
    return [*rows, rows[7], rows[7]]


def _brute_force(rows, positives, negatives, window):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, v, other in usable if i != anchor)
        for s, positive, _ in [x for x in scored if x[2]][:positives]:
            near = [x for x in scored if not x[2] and window[0] * -s <= 100 * -x[0] <= window[1] * -s]
            found += [(anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("window", [(30, 90), (95, 100)])
def test_negatives_of_made_up_vectors(spark, monkeypatch, window):
    for name, value in dict(ANCHORS_PER_PASS=20, ANCHORS_TOGETHER=7, TREE_VECTORS=120, LEAF_VECTORS=5, CHILDREN=3).items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = _made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=4, negatives=6, window=window)
    expected = _brute_force(rows, 4, 6, window)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_no_anchors_give_no_negatives(spark):
    table = spark.createDataFrame(_made_up_vectors(), SCHEMA)
    for found in (mine_hard_negatives(table, F.lit(False)), mine_hard_negatives(table.limit(0), F.lit(True))):
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert found.count() == 0


def test_trees_hold_every_row_within_its_boxes():
    vectors = np.random.default_rng(1).normal(size=(3000, 5))
    nodes, rows = [pack(vectors)], []
    while nodes:
        node = nodes.pop()
        if node.rows is not None:
            rows += node.rows.tolist()
            assert len(node.rows) <= hard_negatives.LEAF_VECTORS
            assert (vectors[node.rows] >= node.low).all() and (vectors[node.rows] <= node.high).all()
        for child in node.children:
            assert (child.low >= node.low).all() and (child.high <= node.high).all()
        nodes += node.children
    assert sorted(rows) == list(range(3000))
