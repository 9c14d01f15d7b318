"""Queries that apply the text operators to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_pairs, cotraining, decontamination, filter_audit, language_id, likelihood_filter, page_text, passage_dedup, simhash_dedup, suffix_dedup, toxicity, url_rules
from eventlens.session import shared_dir, ship_library


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    shared_dir(spark)  # the operators cut lineage with checkpoints
    ship_library(spark)  # and run Python on the executors
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(count: int):
    """crc32 of the document's id as text, modulo count: splits documents the same way everywhere."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the documents is held out of the training."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_remainder(5) != 0).select("doc_id", "toxic")
    model = toxicity.train_toxicity(_sampled(labels, 20_000, docs))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def _sampled(labels: DataFrame, most: int, docs: DataFrame) -> DataFrame:
    """Texts of about `most` labelled documents at most; their ids are few enough to broadcast."""
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * share))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in a run of 20 words seen earlier, and a digest of the rest."""
    return passage_dedup.dedup_passages(_table(spark, data_dir, "documents")).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of documents it is linked to."""
    return simhash_dedup.simhash_components(_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in a 50-byte string of an earlier one, and a digest of the rest."""
    return suffix_dedup.dedup_substrings(_table(spark, data_dir, "documents")).drop("text")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level tokens and decode it again; digests of both."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2(byte_pairs.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, and whether to keep it."""
    return cotrained_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def cotrained_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train both views on the labelled documents and score all; the small view rows are computed once."""
    views = cotraining.document_views(docs).checkpoint()
    return cotraining.score_quality(views, cotraining.train_quality(views, labels))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with changed numbers, names or units."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a quarter of the documents is held out of the training."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.train_languages(docs.where(_remainder(4) != 2))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def likelihood_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures of every document and whether it is kept, judged against all documents labelled as good."""
    docs = _table(spark, data_dir, "documents")
    trusted = _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return likelihood_filter.filter_documents(docs, likelihood_filter.likelihood_ratios(docs, trusted))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages")
    return page_text.extract_pages(pages, page_text.train_pages(pages))


#: Sites whose pages are wanted or not, by host and path.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules allow or block each page's URL, and which rule says so."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, for every order in which they can be applied."""
    failures = filter_audit.text_failures(_table(spark, data_dir, "documents"))
    return filter_audit.audit_filters(failures, _table(spark, data_dir, "labels"))
