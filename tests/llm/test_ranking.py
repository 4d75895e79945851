"""Ranked search on small made-up texts, against scores worked out for every document."""

import math
import random
import re
from collections import Counter

import pytest

from rollwise.llm import ranking
from tests.llm.tables import documents, odd_documents, prose


def words_of(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def plain_ranks(texts, items, count):
    """Every document's score for every item, by the formula as it stands."""
    terms = {number: Counter(words_of(text)) for number, text in enumerate(texts, 1)}
    n, total = sum(bool(each) for each in terms.values()), sum(each.total() for each in terms.values())
    held = Counter(word for each in terms.values() for word in each)
    result = {}
    for item, text in items:
        scores = []
        for number, own in terms.items():
            m = 100 - 25 + (25 * own.total() * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[word] + 1))) * (10**9 * own[word] // (1000 * own[word] + 12 * m))
                        for word in words_of(text))
            if score > 0:
                scores.append((-score, number))
        result[item] = [(rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:count], 1)]
    return result


@pytest.mark.parametrize("items_at_once", [256, 2])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranking, "ITEMS", items_at_once)
    monkeypatch.setattr(ranking, "CLASSES", 7)
    random.seed(4)
    texts = [None, "", "?!", "Shore, shore; WALKER-walker 42", *[prose(random.randrange(60), random.choice([3, 20, 80])) for _ in range(300)]]
    texts += ["same words here"] * 50 + ["here same words"] * 3
    items = [(1, "same words"), (2, prose(5, 12)), (3, "shore 42 shore"), (4, "nowhere"), (5, None), (6, "BARI, cori! " * 3), (7, "!")]
    found = {item: [] for item, _ in items}
    table = spark.createDataFrame(items, "item_id long, text string")
    for row in ranking.rank_documents(documents(spark, texts), table, 20).collect():
        found[row.item_id].append((row["rank"], row.doc_id, row.score))
    assert {item: sorted(rows) for item, rows in found.items()} == plain_ranks(texts, items, 20)


def test_long_items_are_added_up_in_whole_numbers(spark):
    # So many repeats that sums pass 2**53, where doubles are no longer exact.
    texts, items = ["rare one", "rare two words", "other"], [(1, "rare " * 3_000_000)]
    found = ranking.rank_documents(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((row["rank"], row.doc_id, row.score) for row in found) == plain_ranks(texts, items, 20)[1]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "one", "x"), (1, "one", "x"), (None, "two"  , "x"), (2, None, None)], "item_id long, text string, score string")
    found = ranking.rank_documents(docs, items).collect()
    assert sorted(row.doc_id for row in found if row.item_id == 1) == [4, 4, 4, 4, 5, 5]  # a repeated item, and a repeated document
    assert [row.doc_id for row in found if row.item_id is None] == [5]
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
