"""Jobs over a folder of text tables: each function takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclim.llm import bpe, decontaminate, exact, language_id, language_model, lines, search, secret_scan, simhash, toxicity, warc
from sparkclim.llm.texts import fold
from sparkclim.session import checkpoint_dir
from sparkclim.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"


def ranks_path() -> str:
    """The rank file in the folder of tokenizer files that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of three-word shingles differ in two bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, by a hash of their id, teaches nothing and tests the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scored = toxicity.score(docs, toxicity.fit(docs.where("not held_out"), labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with only one line left of each group of similar lines, and the positions of the others."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    return search.top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of all documents, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 5) == 1).alias("held_out"))
    return language_model.score(docs, docs.where("not held_out"))


def language_centroids(docs: DataFrame) -> language_id.Centroids:
    """A language classifier from two thirds of the documents, by a hash of their id."""
    return language_id.fit(docs.where(fold("doc_id", 3) != 1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    texts = docs.select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    found = language_id.identify(texts, language_centroids(docs))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents and digests of their ids and decoded bytes."""
    return bpe.digests(read_table(spark, folder, "documents"), ranks_path())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, counted by kind and as spans."""
    return secret_scan.span_digests(secret_scan.scan(read_table(spark, folder, "documents")))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder beside the checkpoints, and report what its records hold."""
    archives = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.payload_report(warc.read_archives(spark, archives))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other values."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the one that stays of each group of equal texts."""
    return exact.equal_texts(read_table(spark, folder, "documents"))
