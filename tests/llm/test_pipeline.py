"""The whole corpus pipeline on small made-up documents, odd rows included."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from rollwise.llm.bpe import BytePairCoder
from tests.llm.tables import documents, odd_documents, prose


def test_all_stages_on_odd_rows(spark, scratch_dir):
    texts = [prose(500 + number, 150) for number in range(60)]
    texts += [f"{texts[0]} end", texts[1], "### $$$ " * 80, f"{prose(900, 120)} write to someone@mail.example.com"]  # an address made up for the test
    numbered = documents(spark, texts).withColumn("doc_id", F.col("doc_id") + 100)
    docs = odd_documents(spark).unionByName(numbered)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    stored = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, stored, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        stored = spark.read.parquet(f"{scratch_dir}/{name}")
        assert stored.columns == docs.columns
    kept = {row.doc_id: row.text for row in stored.collect()}
    assert set(range(101, 161)) <= set(kept) and not {161, 162, 163, 1, 2, 3, 4, 5} & set(kept)
    assert kept[164].endswith("[EMAIL]") and kept[101] == texts[0]

    result = corpus_pipeline.run(spark, scratch_dir).collect()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        coder = BytePairCoder(file.read())
    assert result and all(coder.decode(row.ids) == kept[row.doc_id] for row in result)


def test_an_empty_table(spark, scratch_dir):
    odd_documents(spark).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
