"""Chat rendering and nearest neighbours on small made-up tables."""

import hashlib
import random

import numpy as np

from rollwise.llm import chat, neighbours


def test_every_turn_parses_back():
    random.seed(3)
    parts = ["\\", "### ", "</turn>", ": ", "a", " ", "#", "\n", "user", "<", "/turn>", "###", "é"]
    for _ in range(5000):
        turns = [("".join(random.choices(parts, k=random.randint(0, 4))), "".join(random.choices(parts, k=random.randint(0, 8))))
                 for _ in range(3)]
        assert chat.parse_conversation("".join(chat.render_turn(*turn)[0] for turn in turns)) == turns


def test_conversations_are_read_back_in_order(spark):
    # Made-up turns, some with the template's own marks, nulls and a repeated row.
    rows = [(1, 1, "assistant", r"\### a </turn>"), (1, 0, "user", "hi"), (1, 2, "assistant", "é"), (2, 0, None, None),
            (2, 0, None, None), (None, None, "assistant", "x\\")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {row.conv_id: row for row in chat.read_back(chat.render_turns(turns)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256("user\nhi\nassistant\n\\### a </turn>\nassistant\né\n".encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (15, hashlib.sha256("\\### a </turn>é".encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars, found[None].loss_chars) == (2, 0, 2)
    assert chat.read_back(chat.render_turns(turns.limit(0))).count() == 0


def test_neighbours_are_nearly_all_found(spark):
    values = np.random.default_rng(6).normal(size=(600, 12)).astype(np.float32)
    values[100:160] = values[100]
    rows = [(number, vector.tolist()) for number, vector in enumerate(values)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (1080, [1.0]), (1100, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for row in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = (row.vec_id, row.score)
    assert sorted(found) == list(range(0, 600, 20))
    exact, hits = values.astype(float) @ values.T.astype(float), 0
    for query, near in found.items():
        order = sorted((number for number in range(600) if number != query), key=lambda n: (-exact[query, n], n))[:10]
        assert sorted(near) == list(range(1, 11))
        assert all(abs(exact[query, number] - score) < 1e-9 for number, score in near.values())
        hits += len(set(order) & {number for number, _ in near.values()})
    assert hits >= 0.9 * 10 * len(found)
    assert [number for number, _ in found[120].values()] == list(range(100, 110))
    assert neighbours.nearest(table.limit(0), table, 10).count() == 0


def test_a_few_very_long_vectors_dont_blur_the_rest(spark):
    random = np.random.default_rng(8)
    values = random.normal(size=(2000, 24))
    values[77] *= 1e4
    values[78] *= 1e-6
    values[500:510] *= 1e150
    table = spark.createDataFrame([(number, vector.tolist()) for number, vector in enumerate(values)], "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest(table, table.where("vec_id % 50 = 3"), 20).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    exact = values[3::50] @ values.T
    hits = 0
    for query, scores in zip(range(3, 2000, 50), exact, strict=True):
        scores[query] = -np.inf
        hits += len(found[query] & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)
