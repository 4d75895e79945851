"""A training corpus from raw documents, in stages that each read what the last one wrote.

Low-quality texts go, one document of each group of near duplicates stays, personal data is
generalised, sources are mixed to their weights, and the result is encoded.

Texts that are null, empty or shorter than 50 words go in the first stage. Repeated rows count as
copies, so one stays. Null ids and sources are kept as they are; other columns pass through to the
last stage. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollwise.llm import bpe, mixing, personal_data, quality, similar
from rollwise.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its runs of five words."""
    return similar.keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Generalise personal data in the texts."""
    return personal_data.redact_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take every document as often as its source's target asks."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select("doc_id", "ids")


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("personal_data", redact), ("mix", mix),
          ("encode", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored under the warehouse."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
