"""The corpus operators as functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfwise.llm import factorisation, quality_rules, toxicity
from shelfwise.llm.clustering import cluster_vectors
from shelfwise.llm.collocations import mine_collocations
from shelfwise.llm.columns import remainder
from shelfwise.llm.decontamination import find_leaks
from shelfwise.llm.html_text import extract_pages
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.near_duplicates import near_duplicate_groups
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.resharding import reshard


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the learned quality rules keep it."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    judged = quality_rules.judge(documents.select("doc_id", "text"), quality_rules.fit(documents, labels), "stats", "rejected_by")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (judged.select("doc_id", "stats.*", "rejected_by")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near copies, and whether it is the one that stays."""
    return near_duplicate_groups(_table(spark, folder, "documents")).drop("row_key", "group_key")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; documents whose id falls into the held-out fifth teach nothing."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(documents, labels.where(remainder("doc_id", 5) != 0))
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return (toxicity.with_toxicity(documents.select("doc_id", "text"), model, "toxicity")
            .select("doc_id", held_out.alias("held_out"), "toxicity.*"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark, with these items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 1024, with each piece's checksum; TOKENIZER_DIR names the folder of the vocabulary."""
    return (pack_documents(_table(spark, folder, "documents"), ranks_file())
            .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"))


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licenses(_table(spark, folder, "documents"))


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents moved from 12 to 16 shards of near equal bytes."""
    return (reshard(_table(spark, folder, "documents"), 12, 16)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "old_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; documents whose id falls into the held-out third teach nothing."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    machine = factorisation.fit(documents, labels.where(remainder("doc_id", 3) != 1))
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    return (factorisation.score_quality(documents.select("doc_id", "text"), machine)
            .select("doc_id", held_out.alias("held_out"), "quality.*"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, folder, "pages"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that most surely belong together."""
    return mine_collocations(_table(spark, folder, "documents"))


def by_digest(column: str) -> F.Column:
    """A fixed, arbitrary order of vectors: the SHA-256 of their numbers."""
    return F.sha2(F.concat(F.lit("2:"), F.col(column).cast("string")), 256)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster, of 40 after five rounds."""
    return cluster_vectors(_table(spark, folder, "embeddings"), 40, 5, seed_order=by_digest)
