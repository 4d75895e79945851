"""License notices on small made-up texts, against a plain scan of all words."""

import random
import re

from rollwise.llm import licenses
from tests.llm.tables import by_id, documents, odd_documents, prose


def words_of(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def plain_scan(text):
    words, starts, base, every, score = words_of(text), [], set(), set(), 0.0
    for phrase in licenses.PHRASES:
        size = len(phrase.words)
        found = [place for place in range(len(words)) if words[place:place + size] == phrase.words]
        starts += found
        if found:
            base.add(phrase.label)
            score = 1.0
    for notice in licenses.NOTICES:
        wanted = set(notice.words)
        for start in range(0, len(words), licenses.STEP):
            share = len(wanted & set(words[start:start + licenses.STEP + licenses.REACH])) / len(wanted)
            if share >= notice.share:
                every.add(notice.label)
                score = max(score, share)
    return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | every)), "score": score}


def texts():
    random.seed(2)
    notices = ["Released under the MIT License.", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc\nby\nnc cc by nc", "under the mit",
               "This work is licensed under the GNU General Public License, version 3.", "licensed under gnu general license",
               "Redistribution and use, in source and binary forms, with modification, are permitted", "Kby nc", "mit License THE under"]
    made = [None, "", "...", *notices]
    for _ in range(150):
        parts = [prose(random.randrange(10**6), random.choice([1, 30, 60, 124, 126, 127, 128, 190, 300]))
                 if random.random() < 0.6 else random.choice(notices) for _ in range(random.randrange(1, 7))]
        made.append(" ".join(parts))
    return made


def test_finds_what_a_plain_scan_finds(spark):
    made = texts()
    found = by_id(licenses.find_licenses(documents(spark, made)))
    assert len(found) == len(made)
    for number, text in enumerate(made, 1):
        assert {name: value for name, value in found[number].items() if name != "doc_id"} == plain_scan(text), text


def test_common_words_come_last_in_the_order(spark):
    blocks = licenses.text_blocks(documents(spark, ["the license"] * 5 + ["the mit"] * 3))
    assert licenses.rarest_first(blocks, licenses.PHRASES[:1]) == ["under", "mit", "license", "the"]


def test_main_path_has_no_python(spark):
    plan = licenses.find_licenses(documents(spark, ["cc by nc"]))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "InPandas" not in plan


def test_odd_rows(spark):
    table = odd_documents(spark)
    result = licenses.find_licenses(table)
    assert result.count() == table.count()
    by_id(result)
    assert licenses.find_licenses(table.limit(0)).count() == 0
