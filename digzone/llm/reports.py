"""Reports that run each operator on a directory of corpus tables and return summary metrics.

The directory contains ``documents``, ``benchmark``, ``labels``, ``embeddings`` and
``conversations`` as ``<name>.parquet``. Texts, spans and ids are reported as counts and digests
so that two runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from digzone.llm.chat import format_conversations, extract_masked_text, parse_turns
from digzone.llm.decontamination import find_contamination
from digzone.llm.language import identify_languages, train_language_model
from digzone.llm.lexical_search import search_documents
from digzone.llm.license_texts import COMMON_NAMES, TEMPLATES
from digzone.llm.licenses import find_licenses
from digzone.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from digzone.llm.near_duplicates import find_near_duplicates
from digzone.llm.quality import score_documents
from digzone.llm.repeated_passages import review_repeated_passages
from digzone.llm.rows import read_table, utf8
from digzone.llm.sharding import assign_shards
from digzone.llm.similar_embeddings import find_similar_embeddings
from digzone.llm.token_files import read_token_files, write_token_files
from digzone.llm.tokenizing import tokenize
from digzone.operators.lineage import materialize, new_staging_path

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words of each document match a benchmark n-gram, and which items match."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def token_file_index(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, read them back and return an index of their contents.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    corpus = tokenize(
        read_table(spark, tables_dir, "documents"), tokenizer_path, END_ID, by_word=True
    )
    staging_dir = new_staging_path(spark, "tokens")
    write_token_files(corpus, staging_dir)
    return read_token_files(spark, staging_dir).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's shard and slot, with shards balanced by row count.

    A document's size is its length in bytes plus a 16-byte record header.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (length(utf8("text")).cast("bigint") + 16).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    return assign_shards(
        materialize(docs), SHARDS, tie_break=["size", "text_crc32"]
    ).selectExpr(
        *docs.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, tables_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_mix(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=col("size")
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the near-duplicate group of each document."""
    return find_near_duplicates(read_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each embedding's match count and connected component."""
    return find_similar_embeddings(read_table(spark, tables_dir, "embeddings"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score quality and toxicity, and mark high-quality, non-toxic documents as ``kept``."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return score_documents(docs, labels, ("quality", "toxic")).selectExpr(
        "doc_id",
        "quality_score",
        "quality_content",
        "quality_page",
        "toxic_score",
        "quality_score >= 0.5 AS high_quality",
        "toxic_score > 0.5 AS toxic",
        "quality_score >= 0.5 AND toxic_score <= 0.5 AS kept",
    )


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the effect on each document of removing all repeated 400-byte substrings.

    ``removed_spans`` lists the removed byte ranges. ``has_repeats`` flags the affected documents,
    as well as those with a repeated passage of over 50 words that is too short to be removed.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    n_bytes = length(utf8("text")).cast("bigint")
    return review_repeated_passages(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "has_repeats",
        col("removed").alias("removed_spans"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's licenses and where it mentions the four most common by name.

    The base columns cover only those name matches. ``labels`` also includes all other matching
    templates, and ``score`` is the highest containment score, or 0 if nothing matches.
    """
    matches = find_licenses(read_table(spark, tables_dir, "documents"), TEMPLATES)
    base_matches = F.filter(
        "licenses", lambda entry: entry["template"] < len(COMMON_NAMES)
    )
    return matches.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(base.places, 0L, (total, places) -> total + places) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.last_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute digests of the output's turns and loss-masked text."""
    formatted = col("formatted")
    records = format_conversations(turns).withColumn("turns", parse_turns(formatted))
    transcript = expr(
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return records.withColumn(
        "loss", extract_masked_text(formatted, col("loss_spans"))
    ).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length(formatted).cast("bigint").alias("formatted_chars"),
        size("attachments").cast("bigint").alias("n_attachments"),
        "content_tokens",
    )
