import numpy as np
import pytest
from pyspark.sql import functions as F

from pettyledger.llm import hard_negatives as hn


def brute_force(rows, anchors, positives=5, negatives=3):
    rows = sorted((i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows)
    found = set()
    for anchor, label, vector in rows:
        if anchor % anchors == 0:
            ranked = sorted((-int(vector @ v), i, other == label) for i, other, v in rows if i != anchor)
            for p_score, positive, _ in [r for r in ranked if r[2]][:positives]:
                fitting = [r for r in ranked if not r[2] and -50 * p_score <= -100 * r[0] <= -95 * p_score]
                found |= {(anchor, positive, rank, negative, -p_score, -score)
                          for rank, (score, negative, _) in enumerate(fitting[:negatives], 1)}
    return found


def made_up_vectors(length=24):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, length))
    rows = [(i, int(draw.integers(4)), centres[i % 6] + draw.normal(scale=0.5, size=length)) for i in range(500)]
    same = centres[0] + 0.3
    return [(i, label, np.float32(v).tolist()) for i, label, v in
            rows + [(i, i % 3, same) for i in range(500, 700)] + [(i, i % 2, 0 * same) for i in range(700, 720)]]


@pytest.mark.parametrize("block", [8_192, 64])
def test_negatives_equal_a_search_of_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK", block)
    rows = made_up_vectors()
    odd = [(10_000, None, rows[0][2]), (10_010, 1, None), (10_020, 1, []), (10_030, 1, [None] * 24), (10_040, 1, [float("nan")] * 24),
           (10_050, 1, [float("inf")] * 24), (10_060, 1, [1.0] * 3), (10_070, 1, [1e30] * 24), (None, 1, rows[0][2])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:9]], "vec_id long, label int, embedding array<float>, ask string")
    found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute_force(rows, 10)


def test_bounds_hold_and_rule_rows_out():
    draw = np.random.default_rng(5)
    steps = np.repeat(draw.integers(-300, 300, (400, 4)), 8, axis=1) + draw.integers(-9, 9, (400, 32))
    scores = steps @ steps.T
    widths = []
    for segments in hn.SEGMENTS:
        means, deviations = hn.summaries(steps, segments)
        spread = deviations @ deviations.T + 1e-3
        assert (np.abs(means @ means.T - scores) <= spread).all()
        widths.append(spread.mean())
    assert widths[1] < widths[0] < np.abs(scores).mean() / 10


def test_large_components_stay_exact():
    big = np.array([[2**26, 2**26 + 1], [2**26, -1], [3, 2**26]])
    everything = np.ones((3, 3), bool)
    query, row, score = hn.best_in_range(big, big, everything, np.full(3, -2**63), np.full(3, 2**63 - 1), 3, [])
    assert all(int(s) == int(big[q][0]) * int(big[r][0]) + int(big[q][1]) * int(big[r][1]) for q, r, s in zip(query, row, score))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hn.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
