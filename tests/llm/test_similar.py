import random

import numpy as np

from rollwise.llm import similar
from rollwise.llm.similar import keep_one_of_each, similar_documents
from tests.llm.tables import by_id, documents, odd_documents, prose


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[start:start + size]) for start in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, size, percent):
    """Plain version: all pairs."""
    sets = {number: shingles(text, size) for number, text in enumerate(texts, 1)}
    reached = {number: number for number in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if reached[a] < reached[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    reached[b], changed = reached[a], True
    return {number: (len(sets[number]), reached[number]) for number in sets}


def near_copies():
    random.seed(11)
    texts = [None, "", "one two", "One  TWO", "one two three"]
    for family, length in enumerate((7, 8, 12, 30, 90, 400)):
        base = prose(300 + family, length).split()
        for copy in range(14):
            base = list(base) if copy % 4 else prose(300 + family, length).split()
            for _ in range(copy % 5):
                base[random.randrange(len(base))] = f"new{random.randrange(10**6)}"
            texts.append(" ".join(base))
    return texts + [texts[40].upper()]


def test_components_equal_those_of_all_pairs(spark):
    texts = near_copies()
    for size, percent in ((4, 85), (5, 80)):
        found = by_id(similar_documents(documents(spark, texts), size, percent))
        assert {n: (row["n_shingles"], row["component_id"]) for n, row in found.items()} == components(texts, size, percent)


def test_large_families_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("rollwise.llm.similar.FAMILY", 3)
    texts = near_copies()
    found = by_id(similar_documents(documents(spark, texts), 4, 85))
    assert {n: (row["n_shingles"], row["component_id"]) for n, row in found.items()} == components(texts, 4, 85)


def test_long_texts_part_by_finer_counts(spark, monkeypatch):
    monkeypatch.setattr("rollwise.llm.similar.LONG", 60)
    texts = near_copies()
    found = by_id(similar_documents(documents(spark, texts), 4, 85))
    assert {n: (row["n_shingles"], row["component_id"]) for n, row in found.items()} == components(texts, 4, 85)
    random.seed(1)
    tokens = [np.array([random.getrandbits(64) for _ in range(5000)], np.uint64) for _ in range(2)]
    rows, hashes = np.repeat([0, 1], 5000), np.concatenate(tokens)
    sizes = np.array([5000, 5000])
    counts = similar.unpack(similar._group_counts(rows, hashes, 2), np.uint16).reshape(2, -1)
    fine = similar._long_counts(rows, hashes, sizes).to_pylist()
    assert similar.link_family(sizes, counts, [b"", b""], None, 80).tolist() == [0, 0]
    assert similar.link_family(sizes, counts, fine, None, 80).tolist() == [0, 1]


def test_one_row_of_each_component_stays_when_ids_repeat(spark):
    one, two, three = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, one), (1, one), (1, f"{one} end"), (2, one), (2, two), (None, three), (None, three), (None, f"{three} end"),
            (None, ""), (None, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5 and sum(row.text == "" for row in kept) == 2
    assert [row.doc_id for row in kept if row.text.startswith(one)] == [1]
    assert [row.doc_id for row in kept if row.text == two] == [2]
    assert [row.doc_id for row in kept if row.text.startswith(three)] == [None]


def test_odd_rows(spark):
    table = odd_documents(spark)
    result = similar_documents(table)
    assert result.count() == table.count()
    found = by_id(result.where("doc_id is not null"))
    assert found[7]["component_id"] == 6 and found[2]["component_id"] == 2
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns and kept.where("doc_id = 7").count() == 0 and kept.where("doc_id = 6").count() == 1
    assert similar_documents(table.limit(0)).count() == 0
