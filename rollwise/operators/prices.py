"""Sale prices compared: suspect ones among similar sales, and a yearly index from repeated sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollwise.operators.tables import null_safe_join


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``keys`` (NULL is a value): the number of rows and the two middle values, equal if that is odd.

    A group of any size is spread over tasks. Rows are counted by value, and values by range, each
    about 2% wide. A group has a few thousand ranges at most; adding up their counts shows which
    ones hold the middle, and only the values in these are put in order.
    """
    size = F.floor(F.log2(F.abs(F.col(value).cast("double")) + 1) * 32)
    counted = (rows.groupBy(*keys, value).agg(F.count("*").alias("_n"))
               .withColumn("_range", F.when(F.col(value) < 0, -size).otherwise(size)))
    group = Window.partitionBy(*keys)
    ranges = (counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range"))
              .withColumn("rows", F.sum("_in_range").over(group))
              .withColumn("_before", F.sum("_in_range").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_in_range"))
              .withColumn("_low", F.floor((F.col("rows") + 1) / 2)).withColumn("_high", F.floor(F.col("rows") / 2) + 1)
              .where("_before < _high and _before + _in_range >= _low"))
    upto = F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = null_safe_join(counted, ranges, [*keys, "_range"]).withColumn("_upto", F.col("_before") + upto)

    def at(rank: str):
        return F.max(F.when((F.col("_upto") >= F.col(rank)) & (F.col("_upto") - F.col("_n") < F.col(rank)), F.col(value)))

    return ranked.groupBy(*keys).agg(F.max("rows").alias("rows"), at("_low").alias("low"), at("_high").alias("high"))


def suspect_sale_prices(clean: DataFrame, factor: int = 100) -> DataFrame:
    """Cleaned sales priced at least ``factor`` times the median of comparable sales, or at most that part of it.

    Comparable sales share city, land use and year. No sale is listed where the median isn't above 0.
    """
    keys = ["city", "LandUse", "sale_year"]
    priced = clean.where("SalePrice is not null").select(
        "UniqueID", F.trim("PropertySplitCity").alias("city"), "LandUse", F.year("SaleDateConverted").alias("sale_year"), "SalePrice")
    both = F.col("low") + F.col("high")  # twice the median, exactly
    far = (2 * F.col("SalePrice") >= factor * both) | (2 * factor * F.col("SalePrice") <= both)
    typical = both.cast("double") / 2
    return (null_safe_join(priced, exact_medians(priced, keys, "SalePrice"), keys).where((both > 0) & far)
            .select("UniqueID", *keys, "SalePrice", F.col("rows").alias("comparable_sales"), typical.alias("typical_price"),
                    (F.col("SalePrice").cast("double") / typical).alias("price_ratio")))


def sale_pairs(clean: DataFrame) -> DataFrame:
    """Pairs of years between which a parcel was sold again: their number and the sum of log price ratios.

    Only a parcel's last sale of a year and its first of the next year with any form such a pair, so
    sales are reduced to these two for each parcel and year.
    """
    order = F.struct("SaleDateConverted", "UniqueID")
    price = F.log(F.col("SalePrice").cast("double"))
    years = (clean.where("ParcelID is not null and SalePrice > 0").groupBy("ParcelID", F.year("SaleDateConverted").alias("later"))
             .agg(F.min_by(price, order).alias("first"), F.max_by(price, order).alias("last")))
    parcel = Window.partitionBy("ParcelID").orderBy("later")
    return (years.select("later", F.lag("later").over(parcel).alias("earlier"), (F.col("first") - F.lag("last").over(parcel)).alias("growth"))
            .where("earlier is not null").groupBy("earlier", "later").agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth")))


def fit_levels(pairs: list[tuple[int, int, int, float]]) -> dict[int, tuple[int, float | None]]:
    """Per year: its number of pairs and its level, which fits (earlier, later, pairs, growth) best by least squares.

    The first year's level is 0; years that no chain of pairs connects with it have none.
    """
    years = sorted({year for earlier, later, _, _ in pairs for year in (earlier, later)})
    joined = {years[0]} if years else set()
    while more := {year for pair in pairs if joined & set(pair[:2]) for year in pair[:2]} - joined:
        joined |= more
    place = {year: number for number, year in enumerate(sorted(joined))}
    weights, sums, counts = np.zeros((len(place),) * 2), np.zeros(len(place)), dict.fromkeys(years, 0)
    for earlier, later, number, growth in pairs:
        counts[earlier] += number
        counts[later] += number
        if earlier in place:
            a, b = place[earlier], place[later]
            weights[[a, b], [a, b]] += number
            weights[[a, b], [b, a]] -= number
            sums[[a, b]] += -growth, growth
    levels = np.append(0.0, np.linalg.solve(weights[1:, 1:], sums[1:])) if place else []
    return {year: (counts[year], float(levels[place[year]]) if year in place else None) for year in years}


def repeat_sales_index(clean: DataFrame) -> DataFrame:
    """House prices per year in percent of the first year's, from parcels sold more than once.

    Suspect prices are left out. Spark adds up the pairs of years; a year or two hundred of them make the
    driver's equations.
    """
    pairs = sale_pairs(clean.join(suspect_sale_prices(clean).select("UniqueID"), "UniqueID", "left_anti"))
    levels = fit_levels([tuple(row) for row in pairs.select("earlier", "later", "pairs", "growth").collect()])
    rows = [(year, pairs, None if level is None else 100 * float(np.exp(level))) for year, (pairs, level) in levels.items()]
    return clean.sparkSession.createDataFrame(rows, "sale_year int, n_pairs long, price_index double")


def sales_around_works(sales: DataFrame, works: DataFrame) -> DataFrame:
    """Each sale of a parcel and the next on a later day: ``days`` and log price ``growth`` between, and ``works`` done.

    ``works`` (ParcelID, issued_at, work) belong to the pair whose earlier sale was before them and whose later one
    wasn't; the pair has a map from each kind to its number. Of a parcel's day, only the first and the last sale form pairs.
    """
    price = F.log(F.col("SalePrice").cast("double"))
    sold = (sales.where("ParcelID is not null and SalePrice > 0").groupBy("ParcelID", F.to_date("SaleDate").alias("day"))
            .agg(F.min_by(price, F.struct("SaleDate", "UniqueID")).alias("first"), F.max_by(price, F.struct("SaleDate", "UniqueID")).alias("last")))
    parcel = Window.partitionBy("ParcelID").orderBy("day")
    pairs = (sold.select("ParcelID", "day", F.datediff("day", F.lag("day").over(parcel)).alias("days"),
                         (F.col("first") - F.lag("last").over(parcel)).alias("growth")).where("days is not null"))
    # Sales are dated at midnight, so work from later on a day counts from the next one.
    from_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(86_400_000_000 - 1), F.col("issued_at")))
    done = (works.where("ParcelID is not null and issued_at is not null and work is not null")
            .groupBy("ParcelID", from_day.alias("day"), "work").agg(F.count("*").alias("number")))
    upcoming = F.min("sold_on").over(parcel.rowsBetween(0, Window.unboundedFollowing))
    next_sale = (done.select("ParcelID", "day", F.lit(None).cast("date").alias("sold_on")).unionByName(pairs.select("ParcelID", "day", F.col("day").alias("sold_on")))
                 .groupBy("ParcelID", "day").agg(F.max("sold_on").alias("sold_on")).select("ParcelID", "day", upcoming.alias("sold_on")))
    # The first sale of a parcel ends no pair; work before it is told by the pair's length.
    by_pair = (done.join(next_sale, ["ParcelID", "day"]).join(pairs.select("ParcelID", F.col("day").alias("sold_on"), "days"), ["ParcelID", "sold_on"])
               .where(F.datediff("sold_on", "day") < F.col("days")).groupBy("ParcelID", F.col("sold_on").alias("day"), "work")
               .agg(F.sum("number").alias("number")).groupBy("ParcelID", "day")
               .agg(F.map_from_entries(F.collect_list(F.struct("work", "number"))).alias("works")))
    return pairs.join(by_pair, ["ParcelID", "day"], "left")


def fit_effects(products: dict[tuple[str | None, str | None], float], growth: dict[str | None, float]) -> dict[str, float | None]:
    """Least-squares effect of each kind of work, from sums of products of the pairs' columns; None if it isn't determined.

    The column None has the days between sales.
    """
    names = sorted(growth, key=lambda name: (name is not None, name or ""))
    squares = np.array([[products.get((a, b), products.get((b, a), 0.0)) for b in names] for a in names], float)
    scale = np.sqrt(np.diag(squares))
    values, vectors = np.linalg.eigh(squares / np.outer(scale, scale))
    held = values > 1e-11 * len(names)
    effects = vectors[:, held] @ ((vectors[:, held].T @ (np.array([growth[name] for name in names]) / scale)) / values[held]) / scale
    free = np.abs(vectors[:, ~held]).max(axis=1, initial=0) > 1e-5
    return {name: None if free[place] else float(effects[place]) for place, name in enumerate(names) if name is not None}


def renovation_value(sales: DataFrame, works: DataFrame) -> DataFrame:
    """How much each kind of work adds to a parcel's price in percent, apart from the yearly growth of all prices.

    Spark adds up the products of the pairs' columns; the driver solves one equation for each kind of work.
    """
    spark = sales.sparkSession
    column = F.struct(F.lit(None).cast("string").alias("work"), F.col("days").cast("double").alias("number"))
    others = F.transform(F.map_entries(F.coalesce("works", F.create_map().cast("map<string,bigint>"))),
                         lambda entry: F.struct(entry["key"].alias("work"), entry["value"].cast("double").alias("number")))
    rows = sales_around_works(sales, works).select("growth", F.sort_array(F.concat(F.array(column), others)).alias("columns"))
    sums = (rows.select("growth", F.posexplode("columns").alias("place", "a"), "columns")
            .select("growth", "a", F.explode(F.expr("slice(columns, place + 1, size(columns))")).alias("b"))
            .groupBy(F.col("a.work").alias("one"), F.col("b.work").alias("other"))
            .agg(F.sum(F.col("a.number") * F.col("b.number")).alias("product"), F.sum(F.col("a.number") * F.col("growth")).alias("growth"),
                 F.sum("a.number").cast("long").alias("number")).collect())
    own = {row.one: row for row in sums if row.one == row.other}
    effects = fit_effects({(row.one, row.other): row.product for row in sums}, {name: row.growth for name, row in own.items()}) if own else {}
    found = [(name, own[name].number, None if effect is None else 100 * float(np.expm1(effect))) for name, effect in effects.items()]
    return spark.createDataFrame(found, "work string, permits long, premium_percent double")
