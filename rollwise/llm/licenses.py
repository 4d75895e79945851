"""Find license notices in texts by an exact set-similarity join.

A template is the wording of a notice, as a set of words. A text is cut into overlapping blocks
of words, and a block is found if it contains at least the template's share of these words.

1. All templates' words are put in one order, from the rarest in all texts to the most common.
2. A block that contains ``need`` words of a template shares one of the template's first words in
   that order (its prefix) with it. Blocks are joined to templates on these words only.
3. From the places of the first shared word in both, and from the number of words left behind
   it, follows how many words can be shared at most. Pairs below ``need`` go before any counting.
4. The words shared by what is left are counted. A phrase must also stand there word by word.

All of it is DataFrame functions; the few templates are the only thing that is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What stands between words, once capitals are small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Blocks begin every ``STEP`` words; each run of up to ``REACH`` words is whole in one of them.
STEP, REACH = 128, 64


@dataclass(frozen=True)
class Template:
    """The wording of a notice; a phrase must stand word by word, other templates need ``share`` of their words."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


#: Short phrases that name a license.
PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)
#: Sentences of well-known notices, which are often reworded a little.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and"
                    " associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license"),
    Template("gpl", "licensed under the gnu general public license"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("cc-by", "this work is licensed under a creative commons attribution international license"),
)


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of words of each text, beside doc_id, a hash of the text and its number of words.

    The first row of each text has no words and starts at -1; it stands for the whole text.
    """
    small = F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower())
    cut = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                      F.array_remove(F.split(small, BETWEEN_WORDS), "").alias("all_words"))
    starts = F.when(F.size("all_words") > 0, F.sequence(F.lit(0), F.size("all_words") - 1, F.lit(STEP))).otherwise(F.array())
    blocks = F.transform(starts, lambda start: F.struct(start.alias("start"),
                                                        F.slice("all_words", start + 1, STEP + REACH).alias("words")))
    whole = F.struct(F.lit(-1).alias("start"), _texts([]).alias("words"))
    return (cut.select("doc_id", "text_hash", F.size("all_words").cast("long").alias("n_words"),
                       F.explode(F.array_prepend(blocks, whole)).alias("block"))
            .select("doc_id", "text_hash", "n_words", "block.start", "block.words"))


def rarest_first(blocks: DataFrame, templates: tuple[Template, ...]) -> list[str]:
    """The templates' words by the number of blocks that hold them in all texts; ties by the word."""
    words = sorted({word for template in templates for word in template.words})
    held = blocks.select(F.explode(F.array_intersect(_texts(words), F.col("words"))).alias("word"))
    counts = {row["word"]: row["count"] for row in held.groupBy("word").count().collect()}
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def find_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """Licenses that each whole text names, as one row for each row of ``docs``.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the smallest
    and largest word they start at, from 0. ``base_labels`` has the labels of phrases, ``labels``
    those of notices too, each once, in order, with commas between. ``score`` is the largest share
    of a template's words found in one block, or 0 if no template is found.

    A text that is null or has no word gets zeros and empty labels. Rows that repeat an id and a
    text fare alike. Other columns are ignored.
    """
    templates = (*phrases, *notices)
    if any(len(template.words) > REACH for template in templates):
        raise ValueError(f"a template has at most {REACH} words")
    blocks = text_blocks(docs)
    order = rarest_first(blocks, templates)
    rows = []
    for number, template in enumerate(templates):
        words = sorted(set(template.words), key=order.index)
        need = ceil(template.share * len(words))
        rows += [(word, place, number, words, need, template.words if template.phrase else None)
                 for place, word in enumerate(words[:len(words) - need + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        rows, "prefix string, place int, template int, wanted array<string>, need int, phrase array<string>")
    beginnings = [word for word in order if word in {row[0] for row in rows}]

    known = blocks.withColumn("known", F.array_intersect(_texts(order), F.col("words")))
    begun = known.select("*", F.explode_outer(F.array_intersect(_texts(beginnings), F.col("known"))).alias("word"))
    left_in_block = F.size("known") - F.array_position("known", F.col("word")).cast("int") + 1
    may_share = F.least(left_in_block, F.size("wanted") - F.col("place")) >= F.col("need")
    # A pair that shares several words of the prefix is taken at the first of them.
    first_shared = F.get(F.array_intersect("known", "wanted"), F.lit(0)) == F.col("word")
    pairs = begun.join(F.broadcast(prefixes), (F.col("word") == F.col("prefix")) & may_share & first_shared, "left")

    shared = F.size(F.array_intersect("wanted", "words"))
    begins = F.filter(F.transform("words", lambda word, place: F.when(word == F.col("phrase")[0], place)),
                      lambda place: (place < STEP) & (F.slice("words", place + 1, F.size("phrase")) == F.col("phrase")))
    checked = pairs.select(
        "doc_id", "text_hash", "n_words", "start", "template", (shared / F.size("wanted")).alias("share"),
        (shared >= F.col("need")).alias("enough"), F.when(F.col("phrase").isNotNull(), begins).alias("begins"))
    found = checked.select("*", (F.col("enough") & (F.col("begins").isNull() | (F.size("begins") > 0))).alias("found"))

    def any_of(chosen: tuple[Template, ...], label: str) -> Column:
        numbers = [number for number, template in enumerate(templates) if template.label == label and template in chosen]
        return F.coalesce(F.bool_or(F.col("found") & F.col("template").isin(numbers)), F.lit(False))

    labels = sorted({template.label for template in templates})
    named = found.groupBy("doc_id", "text_hash").agg(
        F.count_if(F.col("start") == -1).alias("copies"), F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.size("begins")), F.lit(0)).alias("places"),
        F.min(F.col("start") + F.get("begins", F.lit(0))).cast("long").alias("first_word"),
        F.max(F.col("start") + F.try_element_at("begins", F.lit(-1))).cast("long").alias("last_word"),
        F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score"),
        F.array(*(F.when(any_of(phrases, label), F.lit(label)) for label in labels)).alias("base"),
        F.array(*(F.when(any_of(templates, label), F.lit(label)) for label in labels)).alias("every"))
    return (named.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "n_words", (F.col("places") / F.col("copies")).cast("long").alias("n_base"), "first_word", "last_word",
                    F.concat_ws(",", F.array_compact("base")).alias("base_labels"),
                    F.concat_ws(",", F.array_compact("every")).alias("labels"), "score"))
