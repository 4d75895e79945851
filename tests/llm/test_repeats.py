import random

import numpy as np
import pyarrow as pa

from rollwise.llm import repeats
from rollwise.llm.repeats import remove_repeats
from tests.llm.tables import by_id, documents, odd_documents, prose


def without_repeats(texts, window):
    """Plain version: every run of words against all earlier ones."""
    seen, kept = set(), {}
    for number, text in enumerate(texts, 1):
        words = (text or "").split()
        keep = [True] * len(words)
        for start in range(len(words) - window + 1):
            run = tuple(words[start:start + window])
            if run in seen:
                keep[start:start + window] = [False] * window
            seen.add(run)
        kept[number] = " ".join(word for word, stays in zip(words, keep, strict=True) if stays)
    return kept


def test_removes_what_a_plain_scan_removes(spark):
    random.seed(5)
    shared, line = prose(7, 45), prose(8, 20)
    texts = [prose(100, 30), f"{prose(101, 25)} {shared}", f"{shared} {prose(102, 3)} {shared}", prose(100, 30),
             "same " * 700, "same " * 30 + prose(103, 20), line, f"{line} {line}", line[:-1], None, ""]
    for number in range(40):
        words = prose(200 + number, 60).split() + shared.split()[random.randrange(30):]
        texts.append(" ".join(words[random.randrange(20):]))
    found = by_id(remove_repeats(documents(spark, texts)))
    assert {number: row["kept"] for number, row in found.items()} == without_repeats(texts, 20)
    assert found[4]["n_removed"] == found[4]["n_words"] == 30
    assert found[7]["n_removed"] == 0 and found[8]["n_removed"] == 40


def test_equal_hashes_of_different_words_are_no_repeats(monkeypatch):
    find = repeats.ngram_hashes
    monkeypatch.setattr(repeats, "ngram_hashes", lambda *given: (starts := find(*given)[0], starts.astype(np.uint64)))
    monkeypatch.setattr(repeats, "mix", lambda values: values * np.uint64(0))  # all anchors are equal, too
    texts = [prose(1, 30), prose(2, 30), prose(1, 30)]
    none = np.zeros(0, np.uint64)
    paths = [repeats._paths(pa.RecordBatch.from_pydict({"doc_id": [number], "text": [text], "twin": [0]}), 1, 20, none)
             for number, text in enumerate(texts)]
    found = repeats._meet(pa.Table.from_batches(paths), 1)
    assert np.frombuffer(b"".join(found.column("docs").to_pylist()), np.int64).tolist() == [2]


def test_edges_around_a_common_passage_are_dealt_out(spark):
    passage = prose(9, 12)
    texts = [f"{prose(1000 + number, 14)} {passage} {prose(3000 + number, 14)}" for number in range(600)]
    texts += [texts[5], f"{prose(1, 9)} {texts[7]}"]
    docs = documents(spark, texts)
    paths = repeats._all_paths(docs.selectExpr("doc_id", "text", "0 as twin"), 17, 20)
    sizes = [row.size for row in paths.selectExpr("bucket", "length(edges) as size").groupBy("bucket").sum("size")
             .toDF("bucket", "size").collect()]
    assert max(sizes) < 3 * sum(sizes) / len(sizes)  # its own share, and two of an anchor that just stays together
    assert {number: row["kept"] for number, row in by_id(remove_repeats(docs)).items()} == without_repeats(texts, 20)


def test_odd_rows(spark):
    table = odd_documents(spark)
    result = remove_repeats(table)
    assert result.count() == table.count()
    found = by_id(result.where("doc_id is not null"))
    assert found[1]["n_words"] == found[2]["n_words"] == 0
    assert found[6]["n_removed"] == 0  # the repeated row isn't an earlier one
    assert found[7]["kept"] == ""
    assert remove_repeats(table.limit(0)).count() == 0
