"""Nearest neighbours by largest inner product, with an adaptive scan over dimensions.

Vectors are scaled down and get an extra coordinate, which puts them on the unit sphere: there the
largest inner product is the smallest distance. Vectors of one class of lengths, which differ by a
factor of two at most, are scaled alike, so that a few very long ones don't blur the rest.

Vectors are rotated at random and lie in lists around centroids, each list in one class. Each
query scans the share ``PROBED`` of each class's lists that are nearest to it, the longest vectors first, and is sent
only to the blocks that hold these. A scan begins with the
first columns only: after a random rotation they estimate the whole distance, and a test on
that estimate abandons most candidates early. The rest are scanned to the end, and the best
get their exact product in double precision.

Centroids come from a bounded sample; every vector is in a list. Lists are packed in blocks of
about ``BLOCK`` vectors, and a longer list is split, so no task holds more than a block and
``CHUNK`` queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBED = 0.85
BLOCK, CHUNK = 8_000, 4_096
MOST_LISTS, SAMPLE_PER_LIST = 1_024, 32
#: Classes of lengths; vectors that are shorter still join the last one.
MOST_CLASSES = 40
#: Columns of each step of the scan, as shares of all.
STEPS = (0.5, 0.75, 1.0)
#: Higher keeps more candidates: an estimate may exceed the limit by this over the root of the columns seen.
CAUTION = 2.1


@dataclass(frozen=True)
class Lists:
    """How vectors are scaled, rotated and dealt to lists.

    ``lengths`` has the greatest length of each class, in descending order, and ``of_class`` the class of each list.
    """

    lengths: np.ndarray
    rotation: np.ndarray
    of_class: np.ndarray
    centroids: np.ndarray

    def turn(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Vectors over these lengths, put on the unit sphere by one more coordinate, and rotated."""
        scaled = vectors / lengths[:, None]
        extra = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))
        return (np.hstack([scaled, extra[:, None]]) @ self.rotation).astype(np.float32)

    def classes(self, vectors: np.ndarray) -> np.ndarray:
        """The class of each vector: the last one that is as long as the vector, or nearly so."""
        fits = self.lengths >= norms(vectors)[:, None] * (1 - 1e-9)
        return np.maximum(fits.sum(axis=1) - 1, 0)

    def distances(self, turned: np.ndarray) -> np.ndarray:
        """Squared distance to each centroid, less the vector's own square."""
        return np.einsum("ij,ij->i", self.centroids, self.centroids) - 2 * turned @ self.centroids.T

    def nearest_list(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each vector, one of its class."""
        classes = self.classes(vectors)
        away = self.distances(self.turn(vectors, self.lengths[classes]))
        return np.where(self.of_class == classes[:, None], away, np.inf).argmin(axis=1)

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """For each query, whether it scans each list."""
        away = self.distances(self.turn(queries, norms(queries)))
        result = np.zeros(away.shape, bool)
        for number in range(len(self.lengths)):
            own = np.flatnonzero(self.of_class == number)
            result[:, own] = away[:, own].argsort(axis=1).argsort(axis=1) < np.ceil(PROBED * len(own))
        return result


def norms(vectors: np.ndarray) -> np.ndarray:
    """Lengths of vectors, also of those whose squares are too large or small for a double."""
    most = np.abs(vectors).max(axis=1)
    return most * np.sqrt(np.square(vectors / most[:, None]).sum(axis=1))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector isn't null or zero and has only finite components; with double values."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding")))


def fit_lists(vectors: DataFrame, count: int, lengths: np.ndarray) -> Lists:
    """Centroids by k-means over a sample of at most ``MOST_LISTS * SAMPLE_PER_LIST`` vectors.

    A class has a share of the lists as large as its share of the sample, and one at least.
    """
    lists = max(1, min(MOST_LISTS, int(count**0.5)))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(lists * SAMPLE_PER_LIST).select("embedding").toPandas()
    values = np.stack(sample["embedding"].to_numpy())
    random = np.random.default_rng(5)
    rotation = np.linalg.qr(random.normal(size=(values.shape[1] + 1,) * 2))[0]
    plain = Lists(lengths, rotation, np.zeros(0, int), np.zeros((0, values.shape[1] + 1), np.float32))
    of_class, centroids = [], []
    for number, length in enumerate(lengths):
        points = plain.turn(own := values[plain.classes(values) == number], np.full(len(own), length))
        if not len(points):
            points = np.zeros((1, values.shape[1] + 1), np.float32)
        fitted = points[random.choice(len(points), max(1, min(len(points), lists * len(points) // len(values))), replace=False)]
        for _ in range(8):
            nearest = (np.einsum("ij,ij->i", fitted, fitted) - 2 * points @ fitted.T).argmin(axis=1)
            sizes = np.bincount(nearest, minlength=len(fitted))
            total = np.zeros_like(fitted)
            np.add.at(total, nearest, points)
            fitted = np.where(sizes[:, None] > 0, total / np.maximum(sizes, 1)[:, None], fitted)
        of_class += [number] * len(fitted)
        centroids.append(fitted)
    return Lists(lengths, rotation, np.array(of_class), np.concatenate(centroids))


def _scan(queries: np.ndarray, candidates: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Squared distances of queries to candidates, infinite where a test abandoned the pair."""
    size = queries.shape[1]
    ends = [max(1, int(size * step)) for step in STEPS]
    first_q, first_c = queries[:, :ends[0]], candidates[:, :ends[0]]
    partial = (np.einsum("ij,ij->i", first_q, first_q)[:, None] + np.einsum("ij,ij->i", first_c, first_c)
               - 2 * first_q @ first_c.T)
    row, column = np.nonzero(partial <= (limits * (ends[0] / size) * (1 + CAUTION / ends[0]**0.5) ** 2)[:, None])
    reached = partial[row, column]
    for begin, end in zip(ends, ends[1:], strict=False):
        step = queries[row, begin:end] - candidates[column, begin:end]
        reached = reached + np.einsum("ij,ij->i", step, step)
        slack = (1 + CAUTION / end**0.5) ** 2 if end < size else 1 + 1e-5
        stay = reached <= limits[row] * (end / size) * slack
        row, column, reached = row[stay], column[stay], reached[stay]
    result = np.full(partial.shape, np.inf, np.float32)
    result[row, column] = reached
    return result


def search_block(lists: Lists, queries: np.ndarray, candidates: np.ndarray, of_list: np.ndarray, count: int) -> np.ndarray:
    """For each query, places of the ``count`` nearest candidates found (-1: none)."""
    turned, probed = lists.turn(queries, norms(queries)), lists.probed(queries)
    best = np.full((len(queries), count), -np.inf)  # inner products over the query's length
    places = np.full((len(queries), count), -1)
    nearness = lists.distances(turned).mean(axis=0)
    # Long vectors come first, then lists that most queries are near to, so that limits tighten early.
    for number in sorted(set(of_list.tolist()), key=lambda each: (lists.of_class[each], nearness[each])):
        length = lists.lengths[lists.of_class[number]]
        asking, members = np.flatnonzero(probed[:, number] & (best[:, -1] < length)), np.flatnonzero(of_list == number)
        if len(asking):
            points = lists.turn(candidates[members], np.full(len(members), length))
            away = _scan(turned[asking], points, (2 - 2 * best[asking, -1] / length).astype(np.float32))
            found = np.hstack([best[asking], (1 - away.astype(float) / 2) * length])
            where = np.hstack([places[asking], np.broadcast_to(members, (len(asking), len(members)))])
            order = np.argsort(-found, axis=1, kind="stable")[:, :count]
            best[asking], places[asking] = np.take_along_axis(found, order, 1), np.take_along_axis(where, order, 1)
    return np.where(np.isfinite(best), places, -1)


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest vectors of each query, but for the row of the same id.

    Both tables have ``vec_id`` and ``embedding``. Returns query_id, rank from 1, vec_id and
    score, the inner product; equal scores go by the smaller id. Vectors that are null, zero or
    hold null or infinite components, or whose size isn't the usual one, take no part. Equal
    vectors are searched once, and of each such group the smallest ids stand for all. An id
    should occur once; of repeated rows with one id, each counts.
    """
    spark, wanted = vectors.sparkSession, count + 1
    asked, every = usable(queries), usable(vectors)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = every.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return empty
    every, asked = (rows.where(F.size("embedding") == size["size"]) for rows in (every, asked))
    numbered = every.withColumn("place", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    distinct = (numbered.where(F.col("place") <= wanted).groupBy("embedding")
                .agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("vec_id", F.col("ids")[0]).checkpoint())
    most = F.array_max(F.transform("embedding", F.abs))
    length = most * F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / most) * (x / most)))
    measured = distinct.select(length.alias("length"))
    longest = measured.agg(F.max("length")).first()[0]
    halvings = F.least(F.floor(F.log2(F.lit(longest) / F.col("length"))), F.lit(MOST_CLASSES - 1))
    classes = measured.groupBy(halvings.alias("class")).agg(F.max("length").alias("length"), F.count("*").alias("rows")).collect()
    lists = fit_lists(distinct, sum(row.rows for row in classes), np.array(sorted((row.length for row in classes), reverse=True)))
    shared = spark.sparkContext.broadcast(lists)

    @F.pandas_udf("int")
    def list_of(column: pd.Series) -> pd.Series:
        return pd.Series(shared.value.nearest_list(np.stack(column)).astype(np.int32))

    listed = distinct.withColumn("list", list_of("embedding")).checkpoint()
    sizes = {row["list"]: row["count"] for row in listed.groupBy("list").count().collect()}
    plan, block, room = [], 0, BLOCK
    for number in sorted(sizes):
        parts = -(-sizes[number] // BLOCK)
        if sizes[number] // parts > room:
            block, room = block + 1, BLOCK
        plan.append((number, block, parts))
        block, room = (block + parts - 1, room - sizes[number]) if parts == 1 else (block + parts, BLOCK)
    chunks = -(-asked.count() // CHUNK) or 1

    @F.pandas_udf("array<int>")
    def blocks_of(column: pd.Series) -> pd.Series:
        probed = shared.value.probed(np.stack(column))
        return pd.Series([sorted({first + part for number, first, parts in plan if row[number] for part in range(parts)}) for row in probed])

    dealt = (listed.join(spark.createDataFrame(plan, "list int, first int, parts int"), "list")
             .withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    single = asked.select("embedding").distinct()
    asking = (single.withColumn("chunk", F.pmod(F.hash("embedding"), F.lit(chunks)))
              .withColumn("block", F.explode(blocks_of("embedding"))))

    def search(query: pd.DataFrame, candidate: pd.DataFrame) -> pd.DataFrame:
        if query.empty or candidate.empty:
            return pd.DataFrame({"embedding": [], "found": []})
        wants, has = np.stack(query["embedding"]), np.stack(candidate["embedding"])
        places = search_block(shared.value, wants, has, candidate["list"].to_numpy(), wanted + 4)
        ids, found = candidate["ids"].to_numpy(), []
        for vector, row in zip(wants, places, strict=True):
            row = row[row >= 0]
            scores = (has[row] * vector).sum(axis=1)
            near = sorted((-score, number) for score, place in zip(scores.tolist(), row, strict=True) for number in ids[place])
            found.append([{"away": away, "vec_id": int(number)} for away, number in near[:wanted]])
        return pd.DataFrame({"embedding": query["embedding"], "found": found})

    found = (asking.groupBy("block", "chunk").cogroup(dealt.groupBy("block", "chunk"))
             .applyInPandas(search, "embedding array<double>, found array<struct<away: double, vec_id: long>>")
             .groupBy("embedding").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, wanted).alias("found")))
    own = asked.select(F.col("vec_id").alias("query_id"), "embedding").join(found, "embedding")
    others = F.slice(F.filter("found", lambda near: near["vec_id"] != F.col("query_id")), 1, count)
    return (own.select("query_id", F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("near.vec_id").alias("vec_id"),
                    (-F.col("near.away")).alias("score")))
