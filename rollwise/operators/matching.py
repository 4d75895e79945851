"""Join hand-typed addresses to parcels by edit distance.

Comparing every permit with every parcel of its house number would grow with the square of a
common number. Instead each parcel's address is cut into one piece more than the edits allowed:
one piece at least must then stand unchanged in the permit's address, near its own place. Pairs meet
on such a piece by an ordinary join, and only these are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_address(text: str | Column) -> Column:
    """Upper case, with one space for every run of characters other than letters and digits, and none at the ends."""
    return F.trim(F.regexp_replace(F.upper(text), r"[^\p{L}\p{Nd}]+", " "))


def _piece_bounds(pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and size of piece ``number`` of a text of ``length`` characters cut into even pieces."""
    start, end = (F.floor(F.col("length") * number / pieces).cast("int") for number in (F.col("number"), F.col("number") + 1))
    return start, end - start


def address_pieces(rows: DataFrame, edits: int) -> DataFrame:
    """A row for each piece of column ``rest``, with the whole text's ``length``, the piece's ``number`` and the ``piece``."""
    start, size = _piece_bounds(edits + 1)
    return (rows.select("*", F.length("rest").alias("length"), F.explode(F.array(*map(F.lit, range(edits + 1)))).alias("number"))
            .withColumn("piece", F.substring("rest", start + 1, size)))


def possible_pieces(rows: DataFrame, edits: int) -> DataFrame:
    """A row for each part of column ``rest`` that can be a piece of a text within ``edits`` of it, as in ``address_pieces``.

    Up to ``number`` edits lie before a piece that is the first to stand unchanged, and the rest after it,
    so it can't have moved further than that from its place as counted from either end.
    """
    places = [F.struct(F.lit(longer).alias("longer"), F.lit(number).alias("number"), F.lit(moved).alias("moved"))
              for longer in range(-edits, edits + 1)  # by how much this text is longer than the other
              for number in range(edits + 1)
              for moved in range(max(-number, longer - (edits - number)), min(number, longer + (edits - number)) + 1)]
    start, size = _piece_bounds(edits + 1)
    return (rows.select("*", F.inline(F.array(*places))).withColumn("length", F.length("rest") - F.col("longer")).where("length >= 0")
            .withColumn("start", start + F.col("moved")).withColumn("size", size).where("start >= 0 and start + size <= length + longer")
            .withColumn("piece", F.substring("rest", F.col("start") + 1, F.col("size"))).drop("longer", "moved", "start", "size"))


def match_addresses(permits: DataFrame, sales: DataFrame, edits: int = 3) -> DataFrame:
    """The parcel nearest to each permit's address, and how many parcels are within ``edits`` of it.

    A parcel is a candidate if its address has the same first word and an edit distance of at most ``edits``;
    of several addresses its nearest counts. The parcel is NULL if none or several are nearest.
    """
    def named(rows: DataFrame, name: str) -> DataFrame:
        plain = rows.withColumn("plain", plain_address(name)).where("plain != ''")
        first = F.substring_index("plain", " ", 1)
        return plain.select("*", first.alias("house"), F.substring(F.col("plain"), F.length(first) + 1, F.length("plain")).alias("rest"))

    parcels = named(sales.where("ParcelID is not null").select("ParcelID", "PropertyAddress").distinct(), "PropertyAddress")
    parcels = address_pieces(parcels.select("ParcelID", "house", "rest").distinct(), edits).withColumnRenamed("rest", "parcel_rest")
    asked = possible_pieces(named(permits.select("permit_id", "address"), "address").select("permit_id", "house", "rest"), edits)
    distance = F.levenshtein("rest", "parcel_rest", edits)
    # Either side has many times the rows of its table. Spark goes by the table's size, and would broadcast them.
    near = (asked.join(parcels.hint("merge"), ["house", "length", "number", "piece"]).withColumn("distance", distance).where("distance >= 0")
            .groupBy("permit_id", "ParcelID").agg(F.min("distance").alias("distance")))
    best = (near.groupBy("permit_id", "distance").agg(F.count("*").alias("parcels"), F.min("ParcelID").alias("ParcelID"))
            .groupBy("permit_id").agg(F.sum("parcels").alias("candidates"), F.min(F.struct("distance", "parcels", "ParcelID")).alias("best")))
    alone = F.col("best.parcels") == 1
    return (permits.select("permit_id").join(best, "permit_id", "left")
            .select("permit_id", F.when(alone, F.col("best.ParcelID")).alias("ParcelID"), F.when(alone, F.col("best.distance")).alias("distance"),
                    F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")))
