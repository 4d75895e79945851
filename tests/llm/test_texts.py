"""Language, toxicity, quality, personal data, byte pairs and mixing on small made-up tables."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollwise.llm import bpe, language, mixing, personal_data, quality, similar, toxicity
from rollwise.llm.samples import sample_per_label
from tests.llm.tables import by_id, documents, odd_documents, prose

#: Function words of two languages and invented stems, enough to tell the two apart.
SPEECH = {"en": "the and of with that this from have were which", "de": "der und von mit dass diese aus haben waren welche"}


def speech(lang, seed, count=120, extra=()):
    random = np.random.default_rng(seed)
    words = [*SPEECH[lang].split(), *({"en": ("thing", "shore", "walker"), "de": ("schnur", "pflug", "zweige")}[lang])]
    return " ".join([*random.choice(words, count), *extra])


def test_language_of_held_out_texts(spark):
    langs = ["en", "de"] * 30
    docs = documents(spark, [speech(lang, seed) for seed, lang in enumerate(langs)]).drop("lang")
    labels = spark.createDataFrame([(number, lang) for number, lang in enumerate(langs, 1)], "doc_id long, lang string")
    model = language.learn_languages(docs.join(labels, "doc_id").where("doc_id <= 40"))
    found = by_id(language.predict_language(docs.where("doc_id > 40"), model))
    assert all(row["lang_pred"] == langs[number - 1] and 0 < row["score"] <= 1 for number, row in found.items())


def test_samples_have_whole_texts_and_long_ones_only_for_want_of_others(spark):
    texts = ["wort " * 100_000, "lied " * 3, "ton", None] + ["laut " * 500] * 40
    docs = documents(spark, texts).withColumn("kind", F.when(F.col("doc_id") == 1, "long").otherwise("any"))
    found = {}
    for row in sample_per_label(docs, docs.select("doc_id", "kind"), "kind", 3, 100).collect():
        found.setdefault(row.label, []).append(row.text)
    assert found["long"] == [texts[0]] and set(found["any"]) <= set(texts[1:]) and {texts[1], texts[2]} & set(found["any"])
    # Most documents of the language have no text or no letter, and must not take the places of those that do.
    rare = documents(spark, [None, "12 34"] * 300 + ["wort"])
    assert language.learn_languages(rare).languages == ("en",)


def test_texts_without_a_letter_have_no_language(spark):
    texts = ["\u2764\ufe0f 12", "1\ufe0f\u20e3", "\u0301", "42!", "\u00e9", "a"]
    model = language.build_model({"en": ["the shore"], "de": ["der strand"]})
    found = by_id(language.predict_language(documents(spark, texts), model))
    assert [found[number]["lang_pred"] == "und" for number in range(1, 7)] == [True] * 4 + [False] * 2


def test_phrases_are_the_longest_that_the_sample_has():
    model = language.build_model({"x": ["abcabd"], "y": ["zzz"]})
    # abcab, ca, b, and q, which no sample has; then nothing.
    assert model.phrases(pa.array(["abcabcabq", "", None]))[:, 0].tolist() == [3, 0, 0]


def test_toxicity_of_held_out_texts(spark):
    langs, toxic = ["en", "de"] * 150, [number % 5 == 0 for number in range(300)]
    slurs = {"en": ("blockhead", "nitwit"), "de": ("dummkopf", "trottel")}  # mild, made-up label cues
    texts = [speech(lang, seed, 60, slurs[lang] if bad else ()) for seed, (lang, bad) in enumerate(zip(langs, toxic))]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(number, int(bad)) for number, bad in enumerate(toxic, 1)], "doc_id long, toxic int")
    seen = docs.where("doc_id <= 240")
    model = toxicity.learn_toxicity(seen, labels.where("doc_id <= 240"), language.build_model({}))
    found = by_id(toxicity.score_toxicity(docs.where("doc_id > 240"), model))
    assert sum(row["predicted"] != toxic[number - 1] for number, row in found.items()) <= 2


def test_quality_figures_and_verdicts(spark):
    good = [speech("en", seed) for seed in range(80)]
    marked = [re.sub(" ", "### ", speech("en", 100 + seed)) for seed in range(8)]
    lines = "a b c\n" * 3 + "\n\n x#"
    found = by_id(quality.rate_documents(documents(spark, [*good, *marked, lines])))
    assert sum(found[number]["kept"] for number in range(1, 81)) >= 78 - sum(found[n]["base_failed"] for n in range(1, 81))
    assert not any(found[number]["kept"] for number in range(81, 89))
    last = found[89]
    assert [last[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [10, 11, 1, 2, 9]
    assert last["base_failed"]


def plain_figures(text):
    """Counts by one rule after the other, for one text alone."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[start:start + 3]) for start in range(len(words) - 2)]
    repeated = {start + place for start, window in enumerate(windows) if windows.count(window) > 1 for place in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated)}


def test_quality_figures_dont_depend_on_other_texts():
    random = np.random.default_rng(12)
    letters = [*"ab-}{~é|#\n\n\n  ", "x y"]
    texts = ["".join(random.choice(letters, random.integers(0, 12))) for _ in range(30_000)]
    texts[45], texts[125], texts[200] = "-", "}", None
    found = quality.text_figures(pa.array(texts))
    for number, text in enumerate(texts):
        assert {name: found[name][number] for name in plain_figures(text)} == plain_figures(text), (number, text)


def plain_entities(text):
    """The patterns as they stand, with all their backtracking."""
    def luhn(digits):
        return sum(int(d) if place % 2 == 0 else sum(divmod(2 * int(d), 10)) for place, d in enumerate(digits[::-1])) % 10 == 0

    checks = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
              "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(part) <= 255 for part in t.split("."))),
              "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 14 <= len(d) <= 19 and luhn(d)),
              "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 10 <= len(d) <= 15)}
    found = [(hit.start(), kind, hit.end()) for kind, (pattern, passes) in checks.items()
             for hit in re.finditer(pattern, text) if passes(hit[0], re.sub("[^0-9]", "", hit[0]))]
    return sorted(found, key=lambda span: (span[0], personal_data.KINDS.index(span[1])))


def test_entities_equal_those_of_the_plain_patterns():
    random = np.random.default_rng(4)
    for letters in ("aB1203.@-+ ()_%é", "012345- .+"):
        for _ in range(4000):
            text = "".join(random.choice(list(letters), random.integers(0, 45)))
            assert personal_data.find_entities(text) == plain_entities(text)


def test_terms_that_give_entities_away_are_removed(spark):
    # Addresses made up for the test; "mailto" stands beside them only.
    texts = [f"{prose(seed, 30)} mailto user{seed}@mail.example.com {prose(seed + 50, 9)}" for seed in range(12)]
    texts += [prose(seed + 100, 60) for seed in range(60)]
    docs = documents(spark, texts)
    assert personal_data.disclosing_terms(docs) == ["mailto"]
    clean = {row.doc_id: row.text for row in personal_data.redact_documents(docs).collect()}
    assert all("[REMOVED] [EMAIL]" in clean[number] and "example" not in clean[number] for number in range(1, 13))
    assert all(clean[number] == texts[number - 1] for number in range(13, 73))


def test_a_table_of_any_size_has_the_same_floor_for_terms(spark, monkeypatch):
    # Addresses made up for the test. So many other words stand beside them that "mailto" is a tiny share of all.
    texts = [f"mailto user{seed}@mail.example.com" for seed in range(5)]
    texts += [" ".join(f"w{seed}x{n} a@b.example w{seed}y{n}" for n in range(600)) for seed in range(60)]
    docs = documents(spark, texts + [prose(seed, 20) for seed in range(200)])
    assert personal_data.disclosing_terms(docs) == ["mailto"]
    found, clean = by_id(personal_data.find_personal_data(docs)), by_id(personal_data.redact_documents(docs))
    assert clean[1]["text"] == "[REMOVED] [EMAIL]"
    monkeypatch.setattr(personal_data, "SENT_TERMS", 0)  # now terms are joined to their texts
    assert by_id(personal_data.find_personal_data(docs)) == found
    assert by_id(personal_data.redact_documents(docs)) == clean


def test_byte_pairs_equal_those_of_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    parts = ["the", " ", "  ", "\n", "é", "ß", "<|endoftext|>", "123", "'ll", "日本", "😀", "\xa0", "aaaa", "...", " The", "\x1c", "Ω"]
    random = np.random.default_rng(9)
    texts = ["".join(random.choice(parts, random.integers(0, 40))) for _ in range(500)] + ["a" * 4000, "", None]
    found = by_id(bpe.encode_documents(documents(spark, texts), path))
    for number, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[number]["ids"] == ids
        assert found[number]["decoded"] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_targets_are_capped_and_reshared():
    found = mixing.source_targets({"b": 1000, "a": 10, None: 100, "c": 0})
    assert found["a"] == 20 and found[None] == 200 and found["c"] == 0
    assert found["b"] == pytest.approx(1.5 * 1110 - 220)


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr("rollwise.llm.mixing.GROUP", 20)
    docs = documents(spark, [prose(seed, 5 + seed % 40) for seed in range(400)])
    rows = mixing.choose_copies(docs).collect()
    assert sorted(rows) == sorted(mixing.choose_copies(docs.repartition(5)).collect())
    for source in ("s0", "s1", "s2"):
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.copies * row["size"] for row in own) - own[0].target) <= 45
        assert all(0 <= row.copies <= 2 for row in own)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(row.copies for row in rows)


def test_columns_named_like_helpers_are_kept(spark):
    names = ("_terms", "_text", "_id", "_stays", "label", "hash", "row", "copies", "target")
    docs = documents(spark, [prose(1, 60), prose(1, 60), "mail a@b.example"])  # an address made up for the test
    docs = docs.withColumns({name: F.lit("kept") for name in names})
    for job in (personal_data.redact_documents, similar.keep_one_of_each, quality.keep_good, mixing.mix_sources):
        result = job(docs)
        assert result.columns == docs.columns and {row[name] for row in result.collect() for name in names} <= {"kept"}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    count, path = docs.count(), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    speakers = language.learn_languages(docs)
    labels = spark.createDataFrame([(4, 1), (5, 0), (None, 1), (6, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, speakers)
    jobs = [lambda table: language.predict_language(table, speakers), lambda table: toxicity.score_toxicity(table, model),
            quality.rate_documents, personal_data.find_personal_data, personal_data.redact_documents,
            lambda table: bpe.encode_documents(table, path)]
    for job in jobs:
        result = job(docs)
        assert result.count() == count
        by_id(result)
        assert job(docs.limit(0)).count() == 0
    assert by_id(language.predict_language(docs, speakers))[1]["lang_pred"] == "und"
    assert mixing.mix_sources(docs.limit(0)).count() == 0 and mixing.mix_sources(docs).columns == docs.columns
    assert quality.keep_good(docs).columns == docs.columns
    assert language.learn_languages(docs.limit(0)).languages == ()
