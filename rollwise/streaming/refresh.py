"""Refreshes that find out themselves which source rows are new: by loaded time, or by source files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rollwise.sources.tables import read_files, table_path
from rollwise.streaming.maintained import MaintainedTable


def refresh_loaded_until(table: MaintainedTable, source: DataFrame, until: str,
                         loaded_col: str = "loaded_at") -> DataFrame:
    """Refresh ``table`` with the source rows loaded after its watermark and up to ``until``.

    Only the new rows are read (the loaded-time filter is pushed to the scan, which
    skips row groups when the source is stored in load order). The first refresh of a
    new table reads everything loaded up to ``until``. A time that an earlier refresh has
    reached changes nothing.
    """
    last = table.watermark()
    if last and until <= last:
        return table.publish()
    cond = F.col(loaded_col) <= F.lit(until).cast("timestamp_ntz")
    if last:
        cond = cond & (F.col(loaded_col) > F.lit(last).cast("timestamp_ntz"))
    batch_id = "t" + re.sub(r"\D", "", until)
    return table.refresh(source.where(cond), batch_id, watermark=until)


def last_load(source: DataFrame, loaded_col: str = "loaded_at") -> str | None:
    """The exact time of the newest load; None without any."""
    top = source.agg(F.max(loaded_col)).first()[0]
    return None if top is None else str(top)


def source_files(spark: SparkSession, place: str) -> DataFrame:
    """The Parquet files at a place, with size and time of change; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    columns = [F.col("path"), F.col("length"), F.unix_micros("modificationTime").alias("changed_at")]
    try:
        return files.load(place).select(*columns)
    except AnalysisException:  # nothing there yet
        return spark.createDataFrame([], "path string, length long, changed_at long")


def take_in_new_files(table: MaintainedTable, folder: str, name: str, loaded_col: str = "loaded_at") -> None:
    """Refresh ``table`` with the files that source ``name`` has got since the last successful refresh.

    Rows count as new by the file they came in, whatever time they carry, so late rows are never missed
    and only new files are read. Without any, nothing changes. If a file that was taken in is gone or
    has changed, the source was rewritten, and the table starts over from all of it. The watermark
    is the latest loaded time.
    """
    spark = table.spark
    found, taken = source_files(spark, table_path(folder, name)), table.files_taken()
    rewritten = taken is not None and not taken.join(found, found.columns, "left_anti").isEmpty()
    new = found if taken is None or rewritten else found.join(taken, found.columns, "left_anti")
    paths = [row.path for row in new.select("path").orderBy("path").collect()]
    if not paths and taken is not None and not rewritten:
        return
    rows = read_files(spark, name, paths)
    times = [time for time in (None if rewritten else table.watermark(), last_load(rows, loaded_col)) if time]
    table.refresh(rows, f"files{table.manifest().refresh + 1}", watermark=max(times, default=None), files=new, start_over=rewritten)
