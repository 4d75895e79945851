"""Bounded random samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(docs: DataFrame, labels: DataFrame, label: str, slots: int, usual: int) -> DataFrame:
    """Whole texts of at most ``slots`` random documents of each label, the same at each run.

    ``labels`` has doc_id and the label. Each id falls in one of its label's slots by hash, and a slot
    keeps one: any of those with up to ``usual`` characters, or else the shortest, which bounds the
    sample's size. Ids without a text take no slot. Only ids and lengths are compared; the chosen ids,
    labels times slots at most, are broadcast to fetch their texts. Rows that repeat a chosen id all come along.
    """
    order = F.xxhash64("doc_id")
    docs = docs.where("text is not null").select("doc_id", "text")
    lengths = docs.groupBy("doc_id").agg(F.max(F.greatest(F.length("text"), F.lit(usual))).alias("length"))
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).join(lengths, "doc_id")
              .groupBy(F.col(label).alias("label"), F.pmod(order, F.lit(slots)).alias("slot"))
              .agg(F.min_by("doc_id", F.struct("length", order)).alias("doc_id")))
    return docs.join(F.broadcast(chosen), "doc_id")
