"""Monthly figures that are stored once when their month closes, and never rewritten.

Under ``root``, ``months/<version>/`` holds the months that one run closed, and ``closes/`` has one row for
each such run, naming its version. That row is written last, in one file, so a run that fails leaves nothing that
is read, and the next run closes its months again. One run at a time may close months.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rollwise.operators.revenue import TS, booked_revenue, first_open_month
from rollwise.sources.staging import define_view

_CLOSES = "open_from timestamp_ntz, version string, close_day int"


def _closes(spark: SparkSession, root: str) -> list:
    try:
        return spark.read.schema(_CLOSES).parquet(f"{root}/closes").orderBy("open_from").collect()
    except AnalysisException:  # nothing has been closed yet
        return []


def close_months(spark: SparkSession, wagers: DataFrame, root: str, name: str, close_day: int = 6) -> DataFrame:
    """Store the months that have closed by the latest ``loaded_at``, and return all months, open ones included.

    Only rows that can be booked after the last closed month are read. The closed months are published as
    the view ``name``. Rows must arrive in about the order of ``loaded_at``: one that claims to be loaded before a
    close that was already run isn't booked. A root keeps the closing day it began with.
    """
    closes = _closes(spark, root)
    if closes and closes[0].close_day != close_day:
        raise ValueError(f"months at {root} close on day {closes[0].close_day}, not {close_day}")
    if closes:
        since = F.lit(closes[-1].open_from)
        closed_at = F.timestamp_add("DAY", F.lit(close_day - 1), since)
        wagers = wagers.where((F.col(TS) >= since) | (F.col("loaded_at") >= closed_at))
    revenue = booked_revenue(wagers, close_day)
    open_from = wagers.agg(first_open_month(F.max("loaded_at"), close_day)).first()[0]
    if open_from and (not closes or open_from > closes[-1].open_from):
        version = uuid.uuid4().hex[:12]
        revenue.where(F.col("month") < F.lit(open_from)).write.parquet(f"{root}/months/{version}")
        entry = spark.createDataFrame([(open_from, version, close_day)], _CLOSES)
        entry.coalesce(1).write.mode("append").parquet(f"{root}/closes")
        closes.append(entry.first())
    if not closes:
        return revenue
    versions = ",".join(close.version for close in closes)
    closed = define_view(spark, name, f"SELECT * FROM parquet.`{root}/months/{{{versions}}}`")
    return closed.unionByName(revenue.where(F.col("month") >= F.lit(closes[-1].open_from)))
