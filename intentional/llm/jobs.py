"""Jobs that apply the text operators to a folder of tables, whole texts and all rows.

Each is a function of (spark, tables_dir) that returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intentional.llm.decontaminate import benchmark_matches
from intentional.llm.language_vectors import identify_languages
from intentional.llm.mixing import mix_sources
from intentional.llm.nearest_vectors import nearest_vectors
from intentional.llm.page_text import extract_main_text
from intentional.llm.ppm import score_texts
from intentional.llm.shingle_join import near_duplicate_groups
from intentional.llm.suffix_dedup import remove_repeated_strings
from intentional.llm.toxicity import score_toxicity
from intentional.llm.window_dedup import remove_repeated_passages


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", *columns)


def held_out(folds: int) -> Column:
    """The documents that learning leaves out: those in one of `folds` parts by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every text under a byte model of six sevenths of the corpus, beside word frequencies."""
    scored = score_texts(_documents(spark, tables_dir), F.coalesce(~held_out(7), F.lit(True)))
    return scored.select("doc_id", (~F.col("is_train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words cut from each document because an earlier one holds the same 50-word passage."""
    cut = remove_repeated_passages(_documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes cut from each document because they lie in a 400-byte string found more than once."""
    cut = remove_repeated_strings(_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text, learned from three quarters of the labelled documents."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(_documents(spark, tables_dir), labels, ~held_out(4))
    return scored.select("doc_id", F.coalesce(held_out(4), F.lit(False)).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text, learned from three quarters of the documents."""
    named = identify_languages(_documents(spark, tables_dir, "lang"), ~held_out(4))
    return named.select("doc_id", F.coalesce(held_out(4), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to, named by its smallest id."""
    return near_duplicate_groups(_documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return benchmark_matches(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training schedule over all documents with temperature weights for their sources."""
    return mix_sources(_documents(spark, tables_dir, "source")).drop("text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
