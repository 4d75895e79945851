"""Hard negatives on small made-up vectors, against all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollwise.llm import negatives


def plain_negatives(rows, step):
    """All anchors against all rows; ``rows`` are id, vector and label."""
    whole = {number: [int(np.floor(256 * float(x))) for x in vector] for number, vector, _ in rows}
    labels, result = {number: label for number, _, label in rows}, set()
    for anchor in (number for number in whole if number % step == 0):
        score = {number: sum(a * b for a, b in zip(whole[anchor], vector)) for number, vector in whole.items()}
        order = sorted((number for number in whole if number != anchor), key=lambda number: (-score[number], number))
        for positive in [number for number in order if labels[number] == labels[anchor]][:5]:
            near = [number for number in order if labels[number] != labels[anchor]
                    and 30 * score[positive] <= 100 * score[number] <= 90 * score[positive]][:10]
            result |= {(anchor, positive, rank, number, score[positive], score[number]) for rank, number in enumerate(near, 1)}
    return result


def table_of(spark, rows):
    return spark.createDataFrame([(number, [float(x) for x in vector], label) for number, vector, label in rows],
                                 "vec_id long, embedding array<float>, label int").repartition(3)


@pytest.mark.parametrize("scale", [1.0, 5000.0])
def test_equal_those_of_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "BLOCK", 16)
    monkeypatch.setattr(negatives, "CELL", 3)
    monkeypatch.setattr(negatives, "GROUP", 4)
    monkeypatch.setattr(negatives, "ZONES", 9)
    random = np.random.default_rng(3)
    values = (random.integers(-3, 4, (400, 5)) * 0.11 * scale).astype(np.float32)  # few different values give many ties
    values[50:120] = values[50]
    rows = [(number, vector, int(random.choice([0, 0, 0, 1, 2, 7]))) for number, vector in enumerate(values)]
    found = negatives.mine_negatives(table_of(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_negatives(rows, 10)


def test_bounds_hold_and_leave_blocks_out():
    random = np.random.default_rng(1)
    centres = random.integers(-200, 200, (30, 8))
    blocks = centres[:, None] + random.integers(-5, 6, (30, 20, 8))
    anchors = random.integers(-50, 50, (12, 8))
    lowest, highest = negatives.score_bounds(anchors, blocks.min(axis=1), blocks.max(axis=1))
    scores = np.einsum("ad,bnd->abn", anchors, blocks)
    assert (lowest <= scores.min(axis=2)).all() and (highest >= scores.max(axis=2)).all()
    assert ((highest < scores.max(axis=(1, 2))[:, None]).mean()) > 0.8


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    places = negatives.hilbert_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_odd_rows(spark):
    good = [(number, [number % 5 + 1.0, 1.0], number % 2) for number in range(30)]
    odd = [(100, None, 1), (110, [float("nan"), 1.0], 1), (120, [None, 1.0], 0), (130, [float("inf"), 1.0], 0), (140, [1.0, 1.0], None),
           (None, [1.0, 1.0], 1), (150, [1.0], 1), (160, [1e30, 1.0], 1), (170, [], 1), (180, [0.0, 0.0], 1)]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    expected = plain_negatives([*good, (180, [0.0, 0.0], 1)], 10)
    assert {tuple(row) for row in negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()} == expected
    assert negatives.mine_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert negatives.mine_negatives(table, F.col("vec_id") < 0).count() == 0
