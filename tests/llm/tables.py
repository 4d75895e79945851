"""Small tables made up for the tests, odd rows included."""

import random

WORDS = [f"{a}{b}{c}" for a in ("ba", "co", "du", "fe") for b in ("ri", "lo", "mat") for c in ("", "n", "sé", "k.")]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, bucket string, size string"


def prose(seed, count):
    """Made-up words."""
    random.seed(seed)
    return " ".join(random.choices(WORDS, k=count))


def documents(spark, texts, partitions=3):
    """A table of these texts with ids from 1, and extra columns whose names operators use too."""
    rows = [(number, text, "en", f"s{number % 3}", len(text or ""), "x", "y") for number, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(partitions)


def odd_documents(spark):
    """Null and empty texts, null ids and sources, repeated rows, ties and one very long text."""
    texts = [None, "", " \t\n ", "one", "one two three", prose(1, 60), prose(1, 60), prose(2, 9000), "é" * 300,
             "a\n\na\nb c\n", "x@", "@.", "😀 " * 30]
    table = documents(spark, texts)
    nulls = spark.createDataFrame([(None, prose(3, 70), None, None, None, None, None), (None,) * 7], DOCUMENT)
    return table.unionByName(table.where("doc_id in (4, 6)")).unionByName(nulls)


def by_id(frame):
    """Rows as dicts by doc_id; repeated ids must have equal rows."""
    found = {}
    for row in frame.collect():
        assert found.setdefault(row.doc_id, row.asDict()) == row.asDict() or row.doc_id is None
    return found
