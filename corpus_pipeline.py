"""A corpus cleaning pipeline: five stages that each read what the one before has written.

Every stage takes (spark, docs, data_dir) and returns documents; the last returns token ids instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_pairs, decontamination, queries, simhash_dedup, suffix_dedup
from eventlens.session import fresh_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    scores = queries.cotrained_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(scores.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash_dedup.simhash_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_repeated_substrings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut what earlier documents already hold, in whole characters; documents with nothing left go."""
    left = suffix_dedup.dedup_substrings(docs, whole_characters=True).select("doc_id", F.col("text").alias("cut"), "n_removed").where("n_removed > 0").dropDuplicates(["doc_id"])
    text = F.coalesce("cut", "text")
    joined = docs.join(left, "doc_id", "left").where((F.length(F.trim("cut")) > 0) | F.col("cut").isNull())
    changed = joined.withColumn("n_chars", F.when(F.col("cut").isNull(), F.col("n_chars")).otherwise(F.length("cut").cast(docs.schema["n_chars"].dataType)))
    return changed.withColumn("text", text).select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The byte-level token ids of each document, with a check that decoding gives the text back."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(docs, ranks)
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2(byte_pairs.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated substrings", remove_repeated_substrings),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing each result to the checkpoint folder."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
