"""Hard negatives against all pairs compared in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from marketpanel.llm import hard_negatives
from marketpanel.llm.hard_negatives import Mining, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def all_pairs(rows, anchors, mining=Mining()):
    usable = lambda r: None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in filter(usable, rows)]
    out = set()
    for a, label, vector in whole:
        if a not in anchors:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in whole if i != a)
        positives = [(i, -s) for s, i, other in ranked if other == label][: mining.positives]
        for p, score in positives:
            fits = [(i, -s) for s, i, other in ranked if other != label and mining.least * score <= -100 * s <= mining.most * score]
            out |= {(a, p, rank, i, score, s) for rank, (i, s) in enumerate(fits[: mining.negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: ties, copies, opposite ones, zeros, nulls, and numbers that are none."""
    rng = random.Random(8)
    centres = [[rng.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)] for _ in range(9)]
    out = [(i, rng.choice([0, 0, 0, 1, 2, None]), [c + rng.choice([0.0, 0.0, 1 / 256, 0.1]) for c in rng.choice(centres)], "x") for i in range(600)]
    out += [(600 + i, i % 3, [0.5] * 6, "x") for i in range(90)] + [(700 + i, i % 2, [0.0] * 6, "x") for i in range(9)]
    return out + [(800, 1, None, "x"), (801, 1, [0.1, None] * 3, "x"), (802, 1, [float("nan")] * 6, "x"), (803, 1, [math.inf] * 6, "x"), (None, 1, [0.5] * 6, "x"), (804, 2, [0.5, 0.5], "x")]


@pytest.mark.parametrize("sizes", [(32_768, 512, 4096), (40, 7, 50)])
def test_negatives_equal_all_pairs(spark, rows, monkeypatch, sizes):
    for name, size in zip(("ANCHORS", "TILE_ANCHORS", "TILE_ROWS"), sizes):
        monkeypatch.setattr(hard_negatives, name, size)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in mine_hard_negatives(frame, frame.where("vec_id % 6 = 0")).collect()]
    want = all_pairs(rows, {r[0] for r in rows if r[0] is not None and r[0] % 6 == 0})
    assert len(got) == len(set(got)) > 100 and set(got) == want


def test_large_components_stay_exact(spark):
    rows = [(i, i % 2, [float(2**22 + i), float(2**21)], "x") for i in range(12)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mining = Mining(positives=2, negatives=2, least=1, most=100)
    assert {tuple(r) for r in mine_hard_negatives(frame, frame, mining).collect()} == all_pairs(rows, set(range(12)), mining) != set()


def test_no_rows_anchors_or_positives(spark):
    frame = spark.createDataFrame([(0, 1, [0.5], "x"), (1, 2, [0.5], "x")], SCHEMA)
    assert mine_hard_negatives(frame, frame).collect() == []
    assert mine_hard_negatives(frame, frame.limit(0)).collect() == []
    assert mine_hard_negatives(frame.limit(0), frame.limit(0)).collect() == []
