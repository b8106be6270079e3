import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import negatives

SCHEMA = "id long, label int, vector array<float>, score string, angle int"


def brute_force(rows, anchors):
    whole = {}
    for i, label, vector, *_ in rows:
        if None not in (i, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            row = (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector])
            whole[i] = min(row, whole.get(i, row))
    out = []
    for anchor in anchors & whole.keys():
        label, vector = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other[1], strict=False)), i) for i, other in whole.items() if i != anchor)
        for score, positive in [(s, i) for s, i in scored if whole[i][0] == label][:5]:
            fitting = [(s, i) for s, i in scored if whole[i][0] != label and 80 * -score <= 100 * -s <= 100 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fitting[:5], 1)]
    return sorted(out)


def mined(spark, rows, anchors):
    found = negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id").isin(anchors)).collect()
    return sorted((r.anchor_id, r.positive_id, r.rank, r.negative_id, r.positive_score, r.negative_score) for r in found)


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors with copies, ties, gaps and clashing columns, made up for the test."""
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    found = [(i, draw.randrange(3), [x + draw.gauss(0, 0.3) for x in draw.choice(centres)], "x", 1) for i in range(600)]
    found += [(i, i % 3, [0.5, 0.25, 0.0, 1.0, 0.0, 0.0], "x", 1) for i in range(600, 900)]  # one very common vector
    found += [found[3], (4, 0, [9.0] * 6, "x", 1), (901, 1, [0.0] * 6, None, None), (902, 1, [1.0, 2.0], None, None), (903, 2, [1e6] * 6, None, None)]
    return found + [(None, 1, [1.0] * 6, None, None), (905, None, [1.0] * 6, None, None), (906, 1, None, None, None), (907, 1, [1.0, None], None, None), (908, 1, [float("nan")] * 6, None, None), (909, 1, [], None, None)]


def test_hard_negatives_equal_brute_force(spark, rows):
    anchors = {0, 3, 4, 50, 77, 300, 640, 641, 901, 902, 903, 905, 906, 909}
    assert mined(spark, rows, anchors) == brute_force(rows, anchors)


def test_anchors_searched_in_several_passes(spark, rows, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS", 3)
    anchors = set(range(0, 80, 10))
    assert mined(spark, rows, anchors) == brute_force(rows, anchors)


def test_tables_without_anchors_or_rows(spark, rows):
    assert mined(spark, rows, {-1}) == []
    assert mined(spark, [], {1}) == []


def test_angles_spare_distant_rows_their_scores():
    draw = np.random.default_rng(1)
    centres = np.eye(8) * 1000
    vectors = np.floor(np.repeat(centres, 100, axis=0) + draw.normal(0, 20, (800, 8)))
    angles = negatives.angles_to(np.eye(8), vectors)
    table = {"id": np.arange(800), "label": np.zeros(800, np.int64), "vector": vectors.tolist(), "angles": angles.tolist()}
    low, high = np.full((10, 1), 500_000), np.full((10, 1), 2**62)
    state = negatives.Search(negatives.Anchors(negatives.pa.table(table).slice(0, 10), low, high, True, 5))
    for at in range(0, 800, 100):
        state.add(*(part[at : at + 100] for part in (table["id"], table["label"], vectors, angles)))
    assert state.scored == 10 * 100
