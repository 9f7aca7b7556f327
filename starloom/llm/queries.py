"""Queries that run each operator with its production settings, given ``(spark, folder)``.

``folder`` holds the Parquet tables ``documents``, ``labels`` and ``benchmark``. Long outputs are
reported as digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    crc32,
    isnotnull,
    length,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from starloom.llm.bpe import encode_documents
from starloom.llm.decontamination import find_contamination
from starloom.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from starloom.llm.jaccard_join import cluster_near_duplicates
from starloom.llm.language_id import identify_languages, train_language_model
from starloom.llm.pretokens import resolve_tokenizer_path
from starloom.llm.quality import score_quality, train_quality_model
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.suffix_dedup import remove_repeated_strings
from starloom.llm.tasks import sanitized_text
from starloom.llm.token_counts import count_tokens
from starloom.sources import filesystem
from starloom.sources.extract import Extract

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(filesystem.literal(Extract(spark, folder).path(name)))


def is_held_out() -> Column:
    """Return the predicate for a deterministic 25% holdout whose labels are never used in training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def whitespace_dedup_rule() -> tuple[Column, Column]:
    """Return a whitespace-insensitive deduplication key and a priority that keeps the longest text."""
    return remove_whitespace(sanitized_text()), -length(sanitized_text())


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items that each document contains."""
    docs = read_table(spark, folder, "documents")
    contamination = (
        find_contamination(docs, read_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(
            array_sort(collect_list("item_id")).alias("items"),
            F.min("edits").alias("edits"),
        )
    )
    return (
        docs.select("doc_id")
        .join(contamination, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("edits").alias("contaminated"),
            coalesce("items", array()).alias("item_ids"),
            col("edits").alias("fewest_edits"),
        )
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the holdout set."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out())
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word passages that occur earlier in the corpus, and report results per document."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = regexp_replace("kept_text", r"[\x09-\x0D]\s*|\x20\s+", " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur elsewhere in the corpus, and report results per document."""
    n_bytes = octet_length(sanitized_text()).cast("bigint")
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_bytes").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    groups = find_exact_duplicates(
        read_table(spark, folder, "documents"), *whitespace_dedup_rule()
    )
    return groups.withColumnRenamed("content_sha256", "text_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language with a model trained without the holdout set."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first document in its connected component of near-duplicates."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_table(spark, folder, "documents")
    return encode_documents(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
