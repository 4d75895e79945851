"""Stakes and revenue in one currency, with the last known exchange rate where a row has none.

An as-of join over a few currencies that hold all rows must not sort a currency in one task. Rates
are first reduced to one for each currency and time. Within a day, a window carries the last rate
on; between days, a window over one row for each currency and day does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollwise.functions.columns import month_start
from rollwise.operators.activity import DEFAULT_SINCE, since_filter

RATE, TS = "requested_exchange_rate", "aggregated_at"


def last_known_rates(wagers: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rate at each ``wanted`` currency and time: that of the latest time up to it, the highest if several differ."""
    rates = (wagers.where(F.col(RATE).isNotNull()).groupBy("currency", TS).agg(F.max(RATE).alias("rate"))
             .unionByName(wanted.select("currency", TS).distinct().withColumn("rate", F.lit(None).cast(wagers.schema[RATE].dataType)))
             .groupBy("currency", TS).agg(F.max("rate").alias("rate")).withColumn("day", F.to_date(TS)))
    earlier = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rates.groupBy("currency", "day").agg(F.max_by("rate", F.when(F.col("rate").isNotNull(), F.col(TS))).alias("last"))
            .select("currency", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    same_day = Window.partitionBy("currency", "day").orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    return (rates.withColumn("rate", F.last("rate", ignorenulls=True).over(same_day)).join(days, ["currency", "day"])
            .select("currency", TS, F.coalesce("rate", "carried").alias("rate")))


def revenue_in_reporting_currency(wagers: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Converted stakes and revenue per month and brand since ``since``, and the rows that no rate is known for.

    Rates from before ``since`` count too. Amounts are added exactly and rounded at the end.
    """
    rows = wagers.where(since_filter(since)).select(TS, "brand_id", "currency", "bet", "ggr", F.col(RATE).alias("rate"))
    lacking = rows.where("rate is null").drop("rate")
    filled = lacking.join(last_known_rates(wagers, lacking), ["currency", TS], "left")
    return (rows.where("rate is not null").unionByName(filled)
            .groupBy(month_start(TS).alias("month"), "brand_id")
            .agg(*(F.round(F.sum(F.col(amount) * F.col("rate")), 2).cast("decimal(38,2)").alias(amount) for amount in ("bet", "ggr")),
                 F.count_if(F.col("rate").isNull()).alias("unconverted_rows")))


def first_open_month(at: str | Column, close_day: int) -> Column:
    """The earliest month that closes after a time."""
    return month_start(F.timestamp_add("DAY", F.lit(1 - close_day), F.col(at) if isinstance(at, str) else at))


def booked_revenue(wagers: DataFrame, close_day: int = 6) -> DataFrame:
    """Stakes and revenue per month, brand and currency, each row booked in a month that was open when it came.

    That is its own month or, if this had closed by ``loaded_at``, the earliest one that hadn't; there it counts as late.
    """
    own, late = month_start(TS), F.col("month") > F.col("own")
    rows = wagers.select(own.alias("own"), F.greatest(own, first_open_month("loaded_at", close_day)).alias("month"),
                         "brand_id", "currency", "bet", "ggr")

    def total(amount: str, counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, F.col(amount))), F.lit(0)).cast("decimal(38,2)")

    return rows.groupBy("month", "brand_id", "currency").agg(
        total("bet", ~late).alias("bet"), total("ggr", ~late).alias("ggr"), total("bet", late).alias("late_bet"),
        total("ggr", late).alias("late_ggr"), F.count_if(late).alias("late_rows"))
