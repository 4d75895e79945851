"""Remove word sequences that documents repeat.

Each run of ``WINDOW`` words is an edge of a de Bruijn graph, from its first words to its
last ones. To find repeated edges without sending every one, the edges that share their
smallest run of ``ANCHOR`` words and follow each other are compacted into one path. Equal edges
have equal anchors, so paths meet by anchor; there their source coordinates (document and
start) tell which edge is the earliest, and the others are repeats. Runs of repeats are then
joined to their documents, whose words under them go.

Repeats within a block of documents are settled before the shuffle, so a passage that a third
of all documents share costs one path for each block. Edges are equal if both their 64-bit hash
and a check agree, 16 bits of a second hash that is made from the bytes in another way.

The edges that run from such a passage into each document's own text all have one anchor. Where
an anchor has more edges than a bucket should hold, they meet by their own hash instead.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.llm.words import TextBlock, map_blocks, mix, ngram_hashes, pack, span_hashes, split_words, unpack, word_hashes
from rollwise.session import checkpoint_dir

WINDOW, ANCHOR = 20, 6
#: Bytes of text whose repeats are settled together before the shuffle.
BLOCK_BYTES = 4 << 20
LAST_ID = np.iinfo(np.int64).max
#: Other values for all bytes, in no linear relation to them, for the second hash.
_OTHER_BYTES = bytes(pow(3, byte, 257) % 256 for byte in range(256))

#: A path: half its anchor's hash, document, twin (tells rows of one id apart), first start and edges;
#: then each edge's hash and check. Without an anchor: runs of repeats already known.
_PATHS = "bucket int, anchors binary, docs binary, twins binary, starts binary, sizes binary, edges binary, checks binary"
_RUNS = "bucket int, docs binary, twins binary, starts binary, sizes binary"


def _windows(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of every run of ``size`` words."""
    words = block.hashes()
    starts, hashes = ngram_hashes(block, words, size)
    if not len(starts):
        return starts, hashes, hashes
    least = np.zeros(max(0, len(words) - ANCHOR + 1), np.uint64)
    for place in range(ANCHOR):
        least = least * np.uint64(0x9E3779B97F4A7C15) + words[place:place + len(least)]
    least, reach, span = mix(least), 1, size - ANCHOR + 1
    while reach < span:  # the smallest anchor among the next ``reach``, which doubles
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return starts, hashes, least[starts]


def _checks(block: TextBlock, starts: np.ndarray, size: int) -> np.ndarray:
    """16 bits of a second hash of the runs of ``size`` words from these ones on."""
    data = np.frombuffer(block.data.tobytes().translate(_OTHER_BYTES), np.uint8)
    return (span_hashes(word_hashes(data, block.starts, block.ends), starts, starts + size) >> np.uint64(48)).astype(np.uint16)


def _later(hashes: np.ndarray, checks: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether an equal hash and check has a smaller document or, in the same one, an earlier start."""
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    result = np.zeros(len(hashes), bool)
    if len(twice):
        items = np.flatnonzero(np.isin(hashes, twice))
        items = items[np.lexsort((starts[items], docs[items], checks[items], hashes[items]))]
        new = np.ones(len(items), bool)
        new[1:] = (hashes[items][1:] != hashes[items][:-1]) | (checks[items][1:] != checks[items][:-1])
        first = np.flatnonzero(new)
        lead = items[np.repeat(first, np.diff(np.append(first, len(items))))]
        result[items] = (docs[items] != docs[lead]) | (starts[items] != starts[lead])
    return result


def _bucket_bounds(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by bucket, the buckets present, and where each begins."""
    order = np.argsort(buckets, kind="stable")
    present, first = np.unique(buckets[order], return_index=True)
    return order, present, np.append(first, len(order))


def _prime_from(least: int) -> int:
    """The first prime from ``least`` on; ids in steps of any other number still fill all buckets."""
    while any(least % factor == 0 for factor in range(2, int(least**0.5) + 1)):
        least += 1
    return least


def _runs(docs: np.ndarray, twins: np.ndarray, starts: np.ndarray, buckets: int) -> dict[str, object]:
    """Join repeats that follow each other into runs, packed by the bucket of their document."""
    order = np.lexsort((starts, twins, docs))
    docs, twins, starts = docs[order], twins[order], starts[order]
    begins = np.ones(len(docs), bool)
    begins[1:] = (docs[1:] != docs[:-1]) | (twins[1:] != twins[:-1]) | (np.diff(starts.astype(np.int64)) != 1)
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, len(docs))).astype(np.uint32)
    docs, twins, starts = docs[first], twins[first], starts[first]
    order, present, bounds = _bucket_bounds((docs % buckets).astype(np.int32))
    return {"bucket": present.astype(np.int32), "docs": pack(docs[order], bounds), "twins": pack(twins[order], bounds),
            "starts": pack(starts[order], bounds), "sizes": pack(sizes[order], bounds)}


def _count_anchors(batch: pa.RecordBatch, buckets: int, window: int) -> pa.RecordBatch | None:
    """Different edges of a block, and of its anchors that have more than one bucket's share of them."""
    _, hashes, anchors = _windows(split_words(batch.column("text")), window)
    if not len(hashes):
        return None
    _, first = np.unique(hashes, return_index=True)
    found, counts = np.unique(anchors[first], return_counts=True)
    many = counts * buckets > len(first)
    return pa.RecordBatch.from_pydict({"anchor": pa.array([None, *found[many].view(np.int64).tolist()], pa.int64()),
                                       "edges": np.append(len(first), counts[many])})


def _frequent_anchors(plain: DataFrame, buckets: int, window: int) -> np.ndarray:
    """Anchors whose edges would overfill a bucket, fewer than there are buckets.

    Blocks leave out anchors that are rare in them, so any other anchor has two buckets' share at most.
    """
    checkpoint_dir(plain.sparkSession)
    counted = (map_blocks(plain.select("text"), lambda batch: _count_anchors(batch, buckets, window), "anchor long, edges long",
                          size=BLOCK_BYTES).groupBy("anchor").agg(F.sum("edges").alias("edges")).checkpoint())
    every = counted.where("anchor is null").first()
    rows = counted.where(F.col("anchor").isNotNull() & (F.col("edges") * buckets > every.edges)).collect() if every else []
    return np.sort(np.array([row.anchor for row in rows], np.int64).view(np.uint64))


def _paths(batch: pa.RecordBatch, buckets: int, window: int, frequent: np.ndarray) -> pa.RecordBatch | None:
    """The compacted paths of a block, and the runs that repeat within the block.

    Each edge of a frequent anchor is a path of its own, in the bucket of its hash.
    """
    block = split_words(batch.column("text"))
    starts, hashes, anchors = _windows(block, window)
    if not len(starts):
        return None
    rows = block.word_rows[starts]
    docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[rows]
    twins = batch.column("twin").to_numpy(zero_copy_only=False).astype(np.uint16)[rows]
    places = (starts - block.first[rows]).astype(np.uint32)
    checks = _checks(block, starts, window)
    later = _later(hashes, checks, docs, places)
    known = _runs(docs[later], twins[later], places[later], buckets)
    empty = pa.array([None] * len(known["bucket"]), pa.binary())
    parts = [pa.RecordBatch.from_pydict({"bucket": known["bucket"], "anchors": empty,
                                         **{name: known[name] for name in ("docs", "twins", "starts", "sizes")},
                                         "edges": empty, "checks": empty})]
    kept = np.flatnonzero(~later)
    alone = np.isin(anchors[kept], frequent)
    begins = np.ones(len(kept), bool)
    begins[1:] = (np.diff(kept) != 1) | (anchors[kept][1:] != anchors[kept][:-1]) | (rows[kept][1:] != rows[kept][:-1]) | alone[1:]
    first = np.flatnonzero(begins)
    # A path has 255 edges at most, so that its size fits a byte.
    first = np.unique(np.concatenate([first, *(first[np.diff(np.append(first, len(kept))) > step] + step
                                               for step in range(255, int(np.diff(np.append(first, len(kept))).max()), 255))]))
    sizes = np.diff(np.append(first, len(kept)))
    meeting = np.where(alone[first], hashes[kept[first]], anchors[kept[first]])
    order, present, bounds = _bucket_bounds((meeting % np.uint64(buckets)).astype(np.int32))
    lead = kept[first[order]]
    ends = np.cumsum(sizes[order])
    edges = kept[np.repeat(first[order] - ends + sizes[order], sizes[order]) + np.arange(len(kept))]
    edge_bounds = np.append(0, ends)[bounds]
    parts.append(pa.RecordBatch.from_pydict({
        "bucket": present.astype(np.int32), "anchors": pack((anchors[lead] >> np.uint64(32)).astype(np.uint32), bounds), "docs": pack(docs[lead], bounds),
        "twins": pack(twins[lead], bounds), "starts": pack(places[lead], bounds),
        "sizes": pack(sizes[order].astype(np.uint8), bounds), "edges": pack(hashes[edges], edge_bounds),
        "checks": pack(checks[edges], edge_bounds)}))
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def _all_paths(plain: DataFrame, buckets: int, window: int) -> DataFrame:
    frequent = _frequent_anchors(plain, buckets, window)
    return map_blocks(plain, lambda batch: _paths(batch, buckets, window, frequent), _PATHS, size=BLOCK_BYTES)


def _meet(table: pa.Table, buckets: int) -> pa.Table:
    """Runs of repeats among the paths of one bucket; known runs pass through."""
    known = table.filter(pa.compute.is_null(table.column("anchors"))).select(["bucket", "docs", "twins", "starts", "sizes"])
    paths = table.filter(pa.compute.is_valid(table.column("anchors")))
    anchors, sizes = unpack(paths.column("anchors"), np.uint32), unpack(paths.column("sizes"), np.uint8).astype(np.int64)
    docs, twins = unpack(paths.column("docs"), np.int64), unpack(paths.column("twins"), np.uint16)
    starts = unpack(paths.column("starts"), np.uint32)
    ordered = np.sort(anchors)
    shared = np.isin(anchors, ordered[1:][ordered[1:] == ordered[:-1]])
    of_edge, counts = np.repeat(shared, sizes), sizes[shared]
    hashes, checks = unpack(paths.column("edges"), np.uint64)[of_edge], unpack(paths.column("checks"), np.uint16)[of_edge]
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    docs, twins = np.repeat(docs[shared], counts), np.repeat(twins[shared], counts)
    starts = (np.repeat(starts[shared], counts) + place).astype(np.uint32)
    later = _later(hashes, checks, docs, starts)
    found = pa.Table.from_pydict(_runs(docs[later], twins[later], starts[later], buckets))
    return pa.concat_tables([known.cast(found.schema), found])


def _cut(docs: pa.Table, runs: pa.Table, window: int) -> pa.Table:
    """Texts of one bucket without the words under runs of repeats."""
    order = np.lexsort((unpack(runs.column("twins"), np.uint16), of_run := unpack(runs.column("docs"), np.int64)))
    of_run, twin_of_run = of_run[order], unpack(runs.column("twins"), np.uint16)[order]
    starts, sizes = unpack(runs.column("starts"), np.uint32)[order], unpack(runs.column("sizes"), np.uint32)[order]
    words_before, removed, kept_texts = [], [], []
    ids, twins = docs.column("doc_id").to_pylist(), docs.column("twin").to_pylist()
    for doc_id, twin, text in zip(ids, twins, docs.column("text").to_pylist(), strict=True):
        words = (text or "").encode().split()
        begin, end = np.searchsorted(of_run, doc_id, "left"), np.searchsorted(of_run, doc_id, "right")
        mine = np.flatnonzero(twin_of_run[begin:end] == twin) + begin
        words_before.append(len(words))
        if len(mine):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts[mine], 1)
            np.add.at(change, starts[mine].astype(np.int64) + sizes[mine] + window - 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            words = list(compress(words, keep.tolist()))
        removed.append(words_before[-1] - len(words))
        kept_texts.append(b" ".join(words).decode())
    return pa.Table.from_pydict({
        "doc_id": pa.array([None if number == LAST_ID else number for number in ids], pa.int64()),
        "n_words": pa.array(words_before, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        "kept": pa.array(kept_texts, pa.string())})


def _with_digest(table: pa.Table) -> pa.Table:
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in table.column("kept").to_pylist()]
    return table.drop_columns(["kept"]).append_column("kept_sha256", pa.array(digests, pa.string()))


def remove_repeats(docs: DataFrame, window: int = WINDOW, digests: bool = False) -> DataFrame:
    """Each document's words without those in a run of ``window`` words that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start; null ids come
    last. All runs are judged on the input. Returns doc_id, n_words, n_removed and the kept words
    joined by one space (``kept``, or its SHA-256 with ``digests``). A null text has no words.
    Rows that repeat both id and text aren't repeats of each other, and fare alike.
    """
    spark = docs.sparkSession
    buckets = _prime_from(4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    plain = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST_ID))).alias("doc_id"), "text",
                        F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int").alias("twin"))
    runs = _all_paths(plain, buckets, window).groupBy("bucket").applyInArrow(lambda table: _meet(table, buckets), _RUNS)

    dealt = plain.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)).cast("int"))

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        table = _cut(texts, found, window)
        return _with_digest(table) if digests else table

    return dealt.groupBy("bucket").cogroup(runs.groupBy("bucket")).applyInArrow(
        cut, f"doc_id long, n_words long, n_removed long, {'kept_sha256' if digests else 'kept'} string")
