"""The operators applied to whole tables of a folder, as jobs of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import bpe, language, licenses, mixing, neighbours, personal_data, quality, ranking, repeats, similar, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _part(parts: int) -> Column:
    """A fixed part of the documents, from 0 to ``parts`` less 1, for setting some aside."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)), F.lit(-1))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the third that is held out."""
    docs = _table(spark, folder, "documents")
    model = language.learn_languages(docs.where(_part(3) != 1))
    return language.predict_language(docs, model).select("doc_id", (_part(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the fifth that is held out."""
    docs = _table(spark, folder, "documents")
    seen = docs.where(_part(5) != 0)
    labels = _table(spark, folder, "labels").where(_part(5) != 0)
    model = toxicity.learn_toxicity(seen, labels, language.learn_languages(seen))
    return toxicity.score_toxicity(docs, model).select("doc_id", (_part(5) == 0).alias("held_out"), "score", "predicted")


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and the text decoded from them, as digests."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(_table(spark, folder, "documents"), vocabulary, digests=True)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85% of their runs of four words."""
    return similar.similar_documents(_table(spark, folder, "documents"), size=4, percent=85)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 20 words that occur earlier."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), window=20, digests=True)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    chosen = mixing.choose_copies(_table(spark, folder, "documents"))
    return (chosen.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("copies_of").cast("int"))))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies",
                    "source"))


def rated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality.rate_documents(_table(spark, folder, "documents"))


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """License notices that every document holds."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 20)
