"""Each document operation over a folder of tables, as a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from proxiloc.llm.byte_pairs import encode_and_decode
from proxiloc.llm.common_lines import without_common_lines
from proxiloc.llm.hash_shards import assign_shards
from proxiloc.llm.lexical_search import search_documents
from proxiloc.llm.near_vectors import nearest_vectors
from proxiloc.llm.page_text import render_pages
from proxiloc.llm.pseudonyms import pseudonymize
from proxiloc.llm.quality_model import fit_quality_model, score_quality
from proxiloc.llm.quality_rules import apply_quality_rules
from proxiloc.llm.repeated_passages import without_repeated_passages
from proxiloc.llm.similar_sets import similar_documents
from proxiloc.llm.source_mix import sampled_copies

#: The rank file that the token queries use, in the folder that TOKENIZER_DIR names.
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text in a shard, at most.
SHARD_BYTES = 32 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def pseudonym_key() -> bytes:
    """The secret in PSEUDONYM_KEY. Without it each call draws a key, which nobody can use to reverse pseudonyms.

    Pseudonyms of one run are linked all the same, but not those of different runs.
    """
    return os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every 50th, by cosine."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    return assign_shards(table(spark, data_dir, "documents"), SHARD_BYTES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages seen earlier, and a digest of what it keeps."""
    kept = without_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The network's quality score of every document; it learns from two thirds of the labels only."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = fit_quality_model(documents, labels.where(~held_out))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    mix = sampled_copies(table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal values replaced, and what was replaced."""
    return pseudonymize(table(spark, data_dir, "documents"), pseudonym_key()).select("doc_id", "text", "replaced")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(table(spark, data_dir, "documents"), shingle_words=3, percent=90, lower=True)


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document and whether it passes its group's rules."""
    judged = apply_quality_rules(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, with digests of the ids and of the bytes they decode to."""
    coded = encode_and_decode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents hold them, and a digest of the rest."""
    kept = without_common_lines(spark, table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
