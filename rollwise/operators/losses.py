"""Players who lose too much within 24 hours.

Sums over the last 24 hours need a player's rows in order, but one account may hold a third of all rows. So
these are first added up by time, and each time is then handed to its own day and to the next one: a
day's task has all that the sums of its times reach back to, and nothing else of the player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600 * 1_000_000
_LOSS = ["gp_id", "ggr", "requested_exchange_rate"]


def counted_wagers(wagers: DataFrame) -> DataFrame:
    """Wagers whose loss and player are known; rows that are equal in every column count once."""
    return wagers.where(" and ".join(f"{column} is not null" for column in _LOSS)).distinct()


def _over_last_day(times: DataFrame, name: str, found: Column) -> DataFrame:
    """Add an aggregate over a player's rows less than 24 hours before column ``at`` (microseconds), and up to it."""
    window = Window.partitionBy("gp_id", "_day").orderBy("at").rangeBetween(1 - DAY, 0)
    own = F.floor(F.col("at") / DAY)
    return (times.withColumn("_day", F.explode(F.array(own, own + 1))).withColumn(name, found.over(window))
            .where(F.col("_day") == own).drop("_day"))


def loss_alerts(wagers: DataFrame, limit: int = 200) -> DataFrame:
    """Times at which a player's loss over 24 hours reaches ``limit``, and didn't at any time within 24 hours before.

    Takes the rows of ``counted_wagers``. Amounts are added exactly and rounded at the end.
    """
    at = F.unix_micros(F.col("aggregated_at").cast("timestamp"))
    times = (wagers.groupBy("gp_id", "aggregated_at").agg(F.sum(F.col("ggr") * F.col("requested_exchange_rate")).alias("lost"))
             .withColumn("at", at))
    over = _over_last_day(times, "loss", F.sum("lost")).where(F.col("loss") >= limit)
    return (_over_last_day(over, "first", F.min("at")).where("first = at")
            .select("gp_id", F.col("aggregated_at").alias("alert_at"), F.round("loss", 2).cast("decimal(38,2)").alias("loss")))
