"""Mine hard negatives: rows of other labels that score close to an anchor's positives.

Vectors lie in blocks of about ``BLOCK`` neighbours on a Hilbert curve, one label to a block. A
block is a row of a Parquet table that begins with its zone map, the least and greatest value of
each component. From these, interval arithmetic bounds the scores that a block can hold for an
anchor. A block is read for an anchor only if a score that the anchor looks for lies within.

Two searches use this: the positives are the best rows of the anchor's own label, from the fifth
best score in the anchor's own block upwards; the negatives are the best of other labels in the
window below each positive. All scores are whole numbers, and results are exact.

Anchors are packed in groups that are neighbours on the curve too. They and the blocks they need
meet in cells of at most ``CELL`` blocks, so that no task holds a whole label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.llm.words import pack, unpack
from rollwise.session import checkpoint_dir, new_run_dir

SCALE = 256
BLOCK, CELL = 512, 128
#: Blocks whose anchors form a group, and zone maps that one task compares with a group's anchors.
GROUP, ZONES = 64, 4096
#: The curve runs through the components that vary most, each cut into 2 to the power of ``BITS`` parts.
CURVE_COMPONENTS, BITS = 8, 4
#: Components from here on would take products of two vectors beyond 64 bits; their rows take no part.
TOO_LARGE = 2**22
ANY = np.iinfo(np.int64)

_BLOCKS = "block long, label int, least array<long>, greatest array<long>, ids binary, vectors binary, asks binary"
_ANCHORS = "anchors long, label int, ids binary, vectors binary, lows binary, highs binary"
_HITS = "anchor_id long, window int, vec_id long, score long"


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers (from 0, below 2**bits) on a Hilbert curve through all cells."""
    axes = np.array(cells.T, np.int64)
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        for axis in range(len(axes)):
            beyond = (axes[axis] & bit) != 0
            swap = np.where(beyond, 0, (axes[0] ^ axes[axis]) & (bit - 1))
            axes[0] ^= np.where(beyond, bit - 1, swap)
            axes[axis] ^= swap
        bit >>= 1
    for axis in range(1, len(axes)):
        axes[axis] ^= axes[axis - 1]
    turn, bit = np.zeros(axes.shape[1], np.int64), top
    while bit > 1:
        turn ^= np.where(axes[-1] & bit, bit - 1, 0)
        bit >>= 1
    axes ^= turn
    places = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | axis >> bit & 1
    return places


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows with all rows, as whole numbers."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < 2**53:  # doubles are exact up to there, and much quicker
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def score_bounds(anchors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each block (by its zone map) can hold for each anchor."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, least) + products(down, greatest), products(up, greatest) + products(down, least)


def best_in_windows(scores: np.ndarray, ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and window, places of the ``count`` best scores within, and whether there is one.

    Of equal scores, the smaller ids go first. ``lows`` and ``highs`` are anchors by windows.
    """
    later = np.empty(len(ids), np.int64)
    later[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    count = min(count, len(ids))
    places = np.zeros((*lows.shape, count), np.int64)
    there = np.zeros(places.shape, bool)
    for window in range(lows.shape[1]):
        inside = (scores >= lows[:, window, None]) & (scores <= highs[:, window, None])
        keys = np.where(inside, scores * len(ids) - later, ANY.min)
        found = np.argpartition(keys, len(ids) - count, axis=1)[:, len(ids) - count:]
        places[:, window], there[:, window] = found, np.take_along_axis(inside, found, 1)
    return places, there


def whole_vectors(vectors: DataFrame, asks: Column) -> DataFrame:
    """Rows that take part, with components as whole numbers and whether each is an anchor."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < TOO_LARGE))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fit & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), scaled.alias("vector"),
                    F.coalesce(asks, F.lit(False)).alias("asks")))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def write_blocks(rows: DataFrame, place: str) -> DataFrame:
    """Store rows as blocks along the Hilbert curve of each label, and read them back."""
    spread = (rows.select(F.posexplode("vector").alias("axis", "value")).groupBy("axis")
              .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread")).orderBy(F.desc("spread"), "axis").limit(CURVE_COMPONENTS).collect())
    # The parts cover two standard deviations on either side of the mean.
    cells = [F.greatest(F.lit(0), F.least(F.lit((1 << BITS) - 1), F.floor(
        (F.get("vector", F.lit(each.axis)) - each.mean) / max(each.spread, 1e-9) * (1 << BITS - 2) + (1 << BITS - 1)))) for each in spread]

    def put_on_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("cells").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield batch.drop_columns(["cells"]).append_column("place", pa.array(hilbert_places(values, BITS)))

    placed = rows.withColumn("cells", F.array(*cells).cast("array<long>")).mapInArrow(
        put_on_curve, "vec_id long, label int, vector array<long>, asks boolean, place long")
    order = ["label", "place", "vec_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, waiting = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            waiting = pa.concat_tables([waiting, pa.Table.from_batches([batch])]) if waiting else pa.Table.from_batches([batch])
            while waiting.num_rows > BLOCK:
                size = _label_run(waiting)
                yield _packed(waiting.slice(0, size), number)
                number, waiting = number + 1, waiting.slice(size)
        while waiting is not None and waiting.num_rows:
            size = _label_run(waiting)
            yield _packed(waiting.slice(0, size), number)
            number, waiting = number + 1, waiting.slice(size)

    placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, _BLOCKS).write.parquet(place)
    return rows.sparkSession.read.parquet(place)


def _label_run(table: pa.Table) -> int:
    """Rows of the next block: up to ``BLOCK`` of the first row's label."""
    labels = table.column("label").slice(0, BLOCK).to_numpy()
    return int((labels == labels[0]).sum())


def _packed(rows: pa.Table, number: int) -> pa.RecordBatch:
    values = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
    whole = np.array([0, rows.num_rows])
    return pa.RecordBatch.from_pydict({
        "block": [number], "label": pa.array([rows.column("label")[0].as_py()], pa.int32()), "least": [values.min(axis=0)],
        "greatest": [values.max(axis=0)], "ids": pack(rows.column("vec_id").to_numpy(), whole),
        "vectors": pack(values.ravel().astype(np.int32), whole * values.shape[1]),
        "asks": pack(rows.column("asks").to_numpy().astype(np.uint8), whole)})


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int, kind: type = np.int64) -> np.ndarray:
    return unpack(column, kind).reshape(rows, -1)


def _first_anchors(blocks: DataFrame, count: int) -> DataFrame:
    """The anchors in groups, each looking for scores from its ``count``th best in its own block upwards."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                ids, asks = unpack(part.column("ids"), np.int64), unpack(part.column("asks"), np.uint8) == 1
                if not asks.any():
                    continue
                vectors = _matrix(part.column("vectors"), len(ids), np.int32)
                scores = products(vectors[asks], vectors)
                scores[ids[asks][:, None] == ids] = ANY.min
                lows = (np.partition(scores, len(ids) - count, axis=1)[:, len(ids) - count] if len(ids) > count
                        else np.full(len(scores), ANY.min))
                whole = np.array([0, len(scores)])
                yield pa.RecordBatch.from_pydict({
                    "anchors": [part.column("block")[0].as_py() // GROUP], "label": part.column("label"), "ids": pack(ids[asks], whole),
                    "vectors": pack(vectors[asks].ravel(), whole * vectors.shape[1]), "lows": pack(np.maximum(lows, ANY.min + 1), whole),
                    "highs": pack(np.full(len(scores), ANY.max), whole)})

    def join(table: pa.Table) -> pa.Table:
        joined = {name: [b"".join(table.column(name).to_pylist())] for name in ("ids", "vectors", "lows", "highs")}
        return pa.Table.from_pydict({"anchors": table.column("anchors").slice(0, 1), "label": table.column("label").slice(0, 1), **joined})

    return blocks.select("block", "label", "ids", "vectors", "asks").mapInArrow(ask, _ANCHORS).groupBy("anchors", "label").applyInArrow(join, _ANCHORS)


def _needed_blocks(anchors: DataFrame, blocks: DataFrame, own_label: bool) -> DataFrame:
    """Blocks that may hold a score within a window of an anchor of each group, by their zone maps alone."""
    zones = blocks.select("block", "label", "least", "greatest")
    parts = max(1, -(-zones.count() // ZONES))
    of_part = zones.withColumn("part", F.pmod(F.xxhash64("block"), F.lit(parts)))
    asked = anchors.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def choose(groups: pa.Table, maps: pa.Table) -> pa.Table:
        found = {"anchors": [], "of_label": [], "block": []}
        if maps.num_rows:
            least, greatest = (np.array(maps.column(name).to_pylist()) for name in ("least", "greatest"))
            labels, numbers = maps.column("label").to_numpy(), maps.column("block").to_numpy()
        for row in range(groups.num_rows if maps.num_rows else 0):
            group = groups.slice(row, 1)
            label, size = group.column("label")[0].as_py(), len(unpack(group.column("ids"), np.int64))
            lowest, highest = score_bounds(_matrix(group.column("vectors"), size, np.int32), least, greatest)
            lows, highs = _matrix(group.column("lows"), size), _matrix(group.column("highs"), size)
            needed = np.zeros(len(labels), bool)
            for window in range(lows.shape[1]):
                needed |= ((lowest <= highs[:, window, None]) & (highest >= lows[:, window, None])
                           & (lows <= highs)[:, window, None]).any(axis=0)
            chosen = numbers[needed & ((labels == label) == own_label)]
            found["anchors"] += [group.column("anchors")[0].as_py()] * len(chosen)
            found["of_label"] += [label] * len(chosen)
            found["block"] += chosen.tolist()
        return pa.table(found, pa.schema([("anchors", pa.int64()), ("of_label", pa.int32()), ("block", pa.int64())]))

    return asked.groupBy("part").cogroup(of_part.groupBy("part")).applyInArrow(choose, "anchors long, of_label int, block long")


def search_windows(anchors: DataFrame, blocks: DataFrame, own_label: bool, count: int) -> DataFrame:
    """The ``count`` best rows in each window of each anchor, with their rank from 1."""
    checkpoint_dir(blocks.sparkSession)
    needed = _needed_blocks(anchors, blocks, own_label).withColumn(
        "cell", F.floor((F.row_number().over(Window.partitionBy("anchors", "of_label").orderBy("block")) - 1) / CELL)).checkpoint()
    read = needed.join(blocks.select("block", "ids", "vectors"), "block")
    cells = needed.select("anchors", F.col("of_label").alias("label"), F.col("cell").alias("of_cell")).distinct()
    asking = anchors.join(cells, ["anchors", "label"])

    def scan(groups: pa.Table, candidates: pa.Table) -> pa.Table:
        asked = unpack(groups.column("ids"), np.int64)
        vectors = _matrix(groups.column("vectors"), len(asked), np.int32)
        lows, highs = _matrix(groups.column("lows"), len(asked)), _matrix(groups.column("highs"), len(asked))
        hits = [np.zeros((4, 0), np.int64)]
        for row in range(candidates.num_rows):
            block = candidates.slice(row, 1)
            ids = unpack(block.column("ids"), np.int64)
            scores = products(vectors, _matrix(block.column("vectors"), len(ids), np.int32))
            if own_label:
                scores[asked[:, None] == ids] = ANY.min // BLOCK  # no row is its own positive
            places, there = best_in_windows(scores, ids, lows, highs, count)
            anchor, window, _ = np.nonzero(there)
            hits.append(np.stack([anchor, window, ids[places[there]], scores[anchor, places[there]]]))
            if row % 16 == 15 or row == candidates.num_rows - 1:
                anchor, window, near, score = np.concatenate(hits, axis=1)
                order = np.lexsort((near, -score, window, anchor))
                of_window = (anchor * lows.shape[1] + window)[order]
                rank = np.arange(len(order)) - np.searchsorted(of_window, of_window)
                hits = [np.stack([anchor, window, near, score])[:, order[rank < count]]]
        anchor, window, near, score = hits[-1] if len(hits) == 1 else np.concatenate(hits, axis=1)
        return pa.Table.from_pydict({"anchor_id": asked[anchor], "window": window.astype(np.int32), "vec_id": near, "score": score})

    found = (asking.groupBy("anchors", "label", "of_cell").cogroup(read.groupBy("anchors", "of_label", "cell")).applyInArrow(scan, _HITS))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def _with_windows(anchors: DataFrame, positives: DataFrame, count: int, low: int, high: int) -> DataFrame:
    """The anchors, now looking below each of their positives."""
    scores = positives.select("anchor_id", "rank", "score").groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("of_rank"))
    each = anchors.select("anchors", "label", "ids", "vectors")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                ids = unpack(part.column("ids"), np.int64)
                vectors = _matrix(part.column("vectors"), len(ids), np.int32)
                yield pa.RecordBatch.from_pydict({
                    "anchors": pa.array(np.repeat(part.column("anchors").to_numpy(), len(ids))), "anchor_id": ids,
                    "label": pa.array(np.repeat(part.column("label").to_numpy(), len(ids))),
                    "vector": pack(vectors.ravel(), np.arange(len(ids) + 1) * vectors.shape[1])})

    def join(table: pa.Table) -> pa.Table:
        score = np.array([[dict(found).get(rank, ANY.min) for rank in range(1, count + 1)] for found in table.column("of_rank").to_pylist()],
                         np.int64)
        known = score != ANY.min
        score = np.where(known, score, 0)
        lows, highs = np.where(known, -(-low * score // 100), 1), np.where(known, high * score // 100, 0)
        return pa.Table.from_pydict({
            "anchors": table.column("anchors").slice(0, 1), "label": table.column("label").slice(0, 1),
            "ids": [table.column("anchor_id").to_numpy().tobytes()], "vectors": [b"".join(table.column("vector").to_pylist())],
            "lows": [lows.tobytes()], "highs": [highs.tobytes()]})

    alone = each.mapInArrow(split, "anchors long, anchor_id long, label int, vector binary")
    return alone.join(scores, "anchor_id").groupBy("anchors", "label").applyInArrow(join, _ANCHORS)


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90) -> DataFrame:
    """Hard negatives of each anchor and positive, best first, with both scores.

    ``vectors`` has vec_id, embedding and label; ``anchors`` tells which rows are anchors. Components
    are scaled by ``SCALE`` and rounded down, and a score is the inner product of two such rows. The
    positives are the anchor's best rows of its own label. Negatives are the best of other labels whose score is
    from ``low`` to ``high`` percent of the positive's. Equal scores go by the smaller vec_id.

    Rows take no part if their id, label, vector or a component is null, if a component isn't finite or reaches
    ``TOO_LARGE`` when scaled, or if their vector's size isn't the usual one. An id should occur once; rows that
    repeat an anchor's id aren't its positives. Anchors without positives, or with none above 0, get no rows.
    """
    spark = vectors.sparkSession
    blocks = write_blocks(whole_vectors(vectors, anchors), new_run_dir(spark, "vector_blocks"))
    place = new_run_dir(spark, "anchors")
    _first_anchors(blocks, positives).write.parquet(f"{place}/first")
    asking = spark.read.parquet(f"{place}/first")
    search_windows(asking, blocks, True, positives).write.parquet(f"{place}/positives")
    near = spark.read.parquet(f"{place}/positives")
    _with_windows(asking, near, positives, low, high).write.parquet(f"{place}/windows")
    found = search_windows(spark.read.parquet(f"{place}/windows"), blocks, False, negatives)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(named, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
