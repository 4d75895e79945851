"""Rank all documents for each of a set of short texts by the words they share.

The items' words are the only ones that matter to a score, and with them a document's length,
as ``m``. Documents whose counts of these words and whose ``m`` are the same form a class: they
score alike for every item. So each document is reduced to its counts, equal ones meet by hash and
are verified, each class is scored once for all items, and its documents then follow in order
of their ids.

Of a class, the first ``count`` ids are enough, as no item takes more. Items are dealt to groups of
about ``ITEMS``, each of which reads all documents, so that a task holds one group's weights only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.words import lower_case, map_blocks, pack, split_words

#: Bytes that stand between words: all of ASCII but letters and digits.
BETWEEN_WORDS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
#: Items whose weights a task holds at once, about.
ITEMS = 256
#: Classes that are scored at once.
CLASSES = 512
LAST_ID = np.iinfo(np.int64).max


def word_numbers(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and place in the vocabulary of each word that is in it, and each row's number of words."""
    block = split_words(texts, BETWEEN_WORDS)
    if not len(block.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), block.counts
    # Words and what stands between them in turn, as one array over the same bytes.
    bounds = np.stack([block.starts, block.ends], axis=1).ravel().astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                  [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(lower_case(block.data).tobytes())])
    places = pc.index_in(parts, value_set=vocabulary).fill_null(-1).to_numpy()[::2]
    known = np.flatnonzero(places >= 0)
    return block.word_rows[known], places[known].astype(np.int64), block.counts


def distinct_words(texts: pa.Array) -> pa.Array:
    """All different words of some texts, in small letters and in order."""
    block = split_words(texts, BETWEEN_WORDS)
    data = lower_case(block.data).tobytes()
    words = {data[start:end] for start, end in zip(block.starts.tolist(), block.ends.tolist(), strict=True)}
    return pa.array(sorted(words), pa.large_binary())


def _number_kind(vocabulary: pa.Array) -> type:
    return np.uint16 if len(vocabulary) < 1 << 16 else np.uint32


def corpus_counts(docs: DataFrame, vocabulary: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all documents, and documents that hold each word of the vocabulary."""
    size = len(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, places, words = word_numbers(batch.column("text"), vocabulary)
        held = np.bincount(np.unique(rows * size + places) % size, minlength=size) if size else np.zeros(0, np.int64)
        found = np.flatnonzero(held)
        return pa.RecordBatch.from_pydict({"place": np.append(found, [-1, -2]),
                                           "total": np.append(held[found], [np.count_nonzero(words), words.sum()]).astype(np.int64)})

    totals = {row.place: row.total for row in
              map_blocks(docs.select("text"), count, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()}
    return totals.get(-1, 0), totals.get(-2, 0), np.array([totals.get(place, 0) for place in range(size)], np.int64)


def word_classes(docs: DataFrame, vocabulary: pa.Array, n_docs: int, n_words: int, count: int) -> DataFrame:
    """Classes of documents with equal counts of the vocabulary's words and equal ``m``.

    ``words`` has each word's place as often as the word occurs, in order, and ``ids`` the ``count``
    smallest ids. Documents without any of the words are left out.
    """
    kind = _number_kind(vocabulary)

    def reduce(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, places, words = word_numbers(batch.column("text"), vocabulary)
        order = np.lexsort((places, rows))
        m = 75 + 25 * words.astype(np.int64) * n_docs // max(n_words, 1)
        bounds = np.append(0, np.cumsum(np.bincount(rows, minlength=batch.num_rows)))
        table = pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "m": m, "words": pack(places[order].astype(kind), bounds)})
        return table.filter(pa.array(np.diff(bounds) > 0))

    reduced = map_blocks(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST_ID))).alias("doc_id"), "text"), reduce,
                         "doc_id long, m long, words binary")
    # Rows meet by the hash; the words and m themselves tell the classes of one hash apart.
    same = [F.col("hash"), F.col("m"), F.col("words")]
    first = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    return (reduced.withColumn("hash", F.xxhash64("m", "words")).withColumn("place", first).where(F.col("place") <= count)
            .groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).select("m", "words", "ids"))


def class_scores(words: np.ndarray, bounds: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scores of classes for all items, as whole numbers; ``weights`` is words by items."""
    size = len(weights)
    cells, times = np.unique(np.repeat(np.arange(len(m)) * size, np.diff(bounds)) + words, return_counts=True)
    values = np.zeros(len(m) * size, weights.dtype)
    values[cells] = 10**9 * times // (1000 * times + 12 * m[cells // size])
    return (values.reshape(len(m), size) @ weights).astype(np.int64)


class _Best:
    """For each item, the classes with the highest scores so far; of equal ones, those with the smallest first id."""

    def __init__(self, items: int, count: int):
        self.count, self.least = count, np.ones(items, np.int64)
        self.item, self.score, self.first = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, object)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        place, item = np.nonzero(scores >= self.least)
        if not len(place):
            return
        firsts = np.array([each[0] for each in ids], np.int64)
        item, score = np.append(self.item, item), np.append(self.score, scores[place, item])
        first, members = np.append(self.first, firsts[place]), np.append(self.ids, ids[place])
        order = np.lexsort((first, -score, item))
        begins = np.searchsorted(item[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - begins[item[order]]
        kept = order[rank < self.count]
        self.item, self.score, self.first, self.ids = item[kept], score[kept], first[kept], members[kept]
        last = order[rank == self.count - 1]
        self.least[item[last]] = score[last]


def _best_of_group(docs: DataFrame, items: list, count: int) -> DataFrame:
    """The best documents for some items (rows of item_id and text), with the item's place among them."""
    texts = pa.array([item.text for item in items], pa.string())
    vocabulary = distinct_words(texts)
    n_docs, n_words, held = corpus_counts(docs, vocabulary)
    worth = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * each + 1))) for each in held.tolist()], np.int64)
    rows, places, _ = word_numbers(texts, vocabulary)
    times = np.bincount(places * len(items) + rows, minlength=len(vocabulary) * len(items)).reshape(-1, len(items))
    # A word counts for less than 10**6 times its weight. Up to 2**53 in all, doubles are exact and quicker to add up.
    exact = int((times * worth[:, None]).sum(axis=0).max(initial=0)) * 10**6 < 2**53
    shared = docs.sparkSession.sparkContext.broadcast((times.astype(np.int32), worth))
    kind = _number_kind(vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weight = shared.value
        weights = (counts * weight[:, None]).astype(np.float64 if exact else np.int64)
        best = _Best(counts.shape[1], count)
        for batch in batches:
            for begin in range(0, batch.num_rows, CLASSES):
                part = batch.slice(begin, CLASSES)
                held = part.column("words").to_pylist()
                bounds = np.append(0, np.cumsum([len(each) for each in held])) // np.dtype(kind).itemsize
                ids = np.empty(part.num_rows, object)
                ids[:] = part.column("ids").to_pylist()
                best.add(class_scores(np.frombuffer(b"".join(held), kind).astype(np.int64), bounds, part.column("m").to_numpy(), weights), ids)
        if len(best.item):
            yield pa.RecordBatch.from_pydict({"item": best.item, "score": best.score, "ids": pa.array(best.ids.tolist(), pa.list_(pa.int64()))})

    return (word_classes(docs, vocabulary, n_docs, n_words, count).mapInArrow(score, "item long, score long, ids array<long>")
            .select("item", "score", F.explode("ids").alias("doc_id")))


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` documents with the highest score above 0 for each item, as item_id, rank, doc_id and score.

    A word's weight falls with the number of documents that hold it, and what a document's repeats
    of it add falls with their number and with the document's length. Words are runs of letters and
    digits, with A to Z taken as a to z and all characters beyond ASCII as letters; those of the
    item count as often as it has them. Equal scores go by the smaller doc_id, null ids last.

    Each row of ``items`` is answered on its own, also where an item_id repeats; a text that is null or
    has no word finds nothing. Rows of ``docs`` that repeat an id count as documents of their own.
    """
    spark = docs.sparkSession
    groups = max(1, -(-items.count() // ITEMS))
    dealt = items.select("item_id", "text").withColumn("group", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(groups):
        chosen = dealt.where(F.col("group") == group).orderBy("item_id", "text").collect()
        if not chosen:
            continue
        numbered = spark.createDataFrame([(place, item.item_id) for place, item in enumerate(chosen)], "item long, item_id long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = _best_of_group(docs, chosen, count).withColumn("rank", place).where(F.col("rank") <= count)
        result = result.unionByName(best.join(F.broadcast(numbered), "item").select(
            "item_id", "rank", F.nullif("doc_id", F.lit(int(LAST_ID))).alias("doc_id"), "score"))
    return result
