"""Table changes expressed as transformations that return the table after the change.

Plain Parquet tables cannot be updated in place, so each change returns a new
DataFrame; a chain of them is one plan, written once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Fail when any of ``cols`` is not a column of ``df`` (Spark's drop ignores unknown names)."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {df.columns}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns, failing on a name the table does not have."""
    require_columns(df, cols)
    return df.drop(*cols)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the result keeps the left key columns once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def slice_boundaries(df: DataFrame, order_col: str, slices: int, rel_error: float = 0.001) -> list:
    """Approximate quantiles of ``order_col`` that cut the table into ``slices`` similar parts.

    Only ``slices - 1`` values reach the driver, whatever the table size.
    """
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    values = df.approxQuantile(order_col, probs, rel_error)
    return sorted(set(values))


def number_within_groups(df: DataFrame, keys: Sequence[str], order_col: str, name: str = "row_num",
                         slices: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` by ascending ``order_col``.

    NULL keys group together. ``order_col`` must be unique within a group. A plain
    window would sort a whole group in one task; here the ordering column is first cut
    into slices at global quantiles, each (group, slice) is numbered locally, and the
    counts of earlier slices are added. A group holding a third of the table is then
    spread over a third of the slices, and the per-group offsets come from a small
    per-(group, slice) count table.
    """
    spark = df.sparkSession
    n_slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = slice_boundaries(df.where(F.col(order_col).isNotNull()), order_col, n_slices)
    if bounds:
        arr = F.array(*[F.lit(b) for b in bounds])
        slice_col = F.size(F.filter(arr, lambda b: b <= F.col(order_col)))
    else:
        slice_col = F.lit(0)
    sliced = df.withColumn("_slice", slice_col)
    part = [*keys, "_slice"]
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*part).orderBy(F.col(order_col).asc_nulls_first())))
    counts = sliced.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (null_safe_join(local, offsets, part)
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_slice", "_local", "_offset"))


def keep_first_per_group(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, from each group of ``keys`` (NULL equal to NULL), the row with the lowest ``order_col``.

    An aggregate, not a window: each task reduces its share of a group before the
    shuffle, so even a group holding a third of the table costs one row per task.
    """
    cols = df.columns
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_kept"))
            .select(*[F.col(f"_kept.{c}").alias(c) for c in cols]))
