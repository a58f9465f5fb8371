"""Corpus jobs: each takes a session and the folder with the tables, and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import (benchmark_leaks, curve_shards, license_scan, mixture, ngram_join, page_text, quality, rare_features,
                        token_alignment, token_spans, toxicity, web_archives, whitening)
from cuadra.llm.tables import table, whole_text
from cuadra.session import new_work_path

N_SHARDS = 40
SHARD_COLUMNS = ["source", "lang", "n_chars"]
# Tokens wanted from each language, as weights; sources within a language count alike.
LANGUAGE_WEIGHTS = {("en",): 4.0, ("de",): 2.0, ("fr",): 2.0, ("es",): 2.0}
# Sources with names like web hosts or collections belong to a domain; here the first one is the open crawl.
CRAWL_SOURCES = ["src0"]
DOMAIN_WEIGHTS = {("crawl",): 1.0, ("collected",): 3.0}


def tokenizer_ranks(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """A tokenizer's file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its sentences."""
    return token_spans.section_tokens(table(spark, folder, "documents"), tokenizer_ranks(), rule="most")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places all documents in 40 shards along a curve through source, language and length."""
    docs = table(spark, folder, "documents")
    sized = docs.select("doc_id", *SHARD_COLUMNS, (F.octet_length(whole_text()) + 16).cast("long").alias("size"),
                        F.crc32(F.encode(whole_text(), "UTF-8")).alias("text_crc32"))
    placed = curve_shards.curve_shards(sized, SHARD_COLUMNS, N_SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").select("doc_id", quality.grade_of_labels().alias("grade"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    return quality.graded(table(spark, folder, "documents"), quality_ratings(spark, folder))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat items of the benchmark."""
    return benchmark_leaks.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names."""
    return license_scan.license_scan(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages into web archives in the shared folder, and lists what can be read back."""
    path = new_work_path(spark, "archives")
    web_archives.write_archives(table(spark, folder, "pages"), path)
    return (web_archives.read_archives(spark, path).filter("record_type is not null")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def source_mixture(**how) -> mixture.Mixture:
    return mixture.Mixture(("domain", "lang", "source"), {
        **DOMAIN_WEIGHTS, **{(domain, *lang): w for (domain,) in DOMAIN_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()}}, **how)


def with_domain(docs: DataFrame) -> DataFrame:
    return docs.withColumn("domain", F.when(F.col("source").isin(CRAWL_SOURCES), "crawl").otherwise("collected"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources reach their weights, up to three times each."""
    docs = with_domain(table(spark, folder, "documents"))
    return (mixture.mixed(docs, source_mixture(epochs=3), mixture.word_tokens())
            .select("doc_id", "domain", "lang", "source", "tokens", "epoch"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels; the rest is held out to measure it."""
    held_out = F.pmod(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")), F.lit(4)) == 2
    labels = table(spark, folder, "labels").filter(~held_out)
    scores = toxicity.toxicity(table(spark, folder, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how far they recognise an edited copy."""
    return rare_features.fingerprint_edits(table(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 widest components of all embeddings, uncorrelated and of equal spread."""
    return whitening.whitened(table(spark, folder, "embeddings"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(table(spark, folder, "pages"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document, and how steadily their tokens pair."""
    return token_alignment.aligned_tokens(table(spark, folder, "documents"), tokenizer_ranks(name="byte_bpe_50k.json"),
                                          tokenizer_ranks(name="piece_bpe_32k.model"))
