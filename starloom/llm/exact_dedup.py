"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    min_by,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from starloom.functions.columns import quoted
from starloom.llm.findings import inner_join_findings, anti_join_ids
from starloom.llm.tasks import sanitized_text
from starloom.model import Store
from starloom.operators.joins import lookup
from starloom.sources.filesystem import materialize, scratch


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs and line breaks for whitespace-insensitive comparison."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    priority: Column | None = None,
    *,
    hash_bytes: int = 16,
    store: Store = materialize,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``content_sha256`` per row.

    Rows are duplicates if their ``content`` (the text by default) is equal. Each group keeps the
    row with the lowest ``priority`` value, breaking ties by smallest id. Null content is treated as
    empty, and null priorities sort first. Rows with a null id are skipped. Every copy of a repeated
    row counts towards the group size and gets the same result.

    Rows are grouped by hash first, then candidates are grouped by their bytes, so collisions cause
    no false matches. Large groups are pre-aggregated before each shuffle and split in each join.
    """
    content, priority = _resolve_content_and_priority(content, priority)
    rank = struct(priority.alias("priority"), "doc_id")
    docs = docs.where(isnotnull("doc_id"))

    def hash_content(df: DataFrame) -> DataFrame:
        return (
            df.select("doc_id", rank.alias("rank"), content.alias("content"))
            .withColumn("digest", unhex(sha2("content", 256)))
            .withColumn("hash", substring("digest", 1, hash_bytes))
        )

    with scratch(docs.sparkSession) as store_temp:
        hashes = store_temp(hash_content(docs).select("doc_id", "hash", "digest"))
        dup_hashes = store_temp(
            hashes.groupBy("hash").count().where("count > 1").select("hash")
        )
        candidate_ids = store_temp(
            lookup(hashes, dup_hashes, ["hash"], "left_semi")
            .select("doc_id")
            .distinct()
        )
        candidates = store_temp(hash_content(inner_join_findings(docs, candidate_ids)))
        groups = candidates.groupBy("hash", "content").agg(
            F.min("rank")["doc_id"].alias("keep_id"), count("*").alias("group_size")
        )
        groups = store_temp(groups.withColumnRenamed("content", "group_content"))
        joined = lookup(candidates, groups, ["hash"])
        singletons = hashes.join(candidate_ids, "doc_id", "left_anti")
        return store(
            joined.where(col("content") == col("group_content"))
            .select("doc_id", "keep_id", "group_size", "digest")
            .union(singletons.select("doc_id", "doc_id", lit(1), "digest"))
            .withColumn("kept", col("doc_id") == col("keep_id"))
            .withColumn("content_sha256", lower(F.hex("digest")))
            .drop("digest")
        )


def drop_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    priority: Column | None = None,
    *,
    store: Store = materialize,
) -> DataFrame:
    """Keep one full row per distinct content, with the id chosen by ``find_exact_duplicates``.

    Rows that share an id are each deduplicated by their own content. If both id and content match,
    the row with the lowest ``priority`` value is kept, and ties are broken deterministically.
    """
    with scratch(docs.sparkSession) as store_temp:
        results = find_exact_duplicates(docs, content, priority, store=store_temp)
        id_stats = results.groupBy("doc_id").agg(
            count("*").alias("n"), F.max("kept").alias("kept")
        )
        affected_ids = store(id_stats.where("n > 1 OR NOT kept"))
        unaffected_docs = anti_join_ids(docs, affected_ids)
        dup_ids = affected_ids.where("kept").select("doc_id")
        if dup_ids.isEmpty():
            return unaffected_docs
        join_keys = ["doc_id", "content_sha256"]
        retained_keys = results.where("kept").select(*join_keys).distinct()
        retained_keys = store(retained_keys.join(dup_ids, "doc_id", "left_semi"))
    content, priority = _resolve_content_and_priority(content, priority)
    row = struct(*map(quoted, docs.columns))
    deduped = (
        inner_join_findings(docs, dup_ids)
        .groupBy("doc_id", sha2(content, 256).alias("content_sha256"))
        .agg(min_by(row, struct(priority, to_json(row))).alias("row"))
    )
    return unaffected_docs.union(
        deduped.join(retained_keys, join_keys, "left_semi").select("row.*")
    )


def _resolve_content_and_priority(
    content: Column | None, priority: Column | None
) -> tuple[Column, Column]:
    """Apply defaults and return the content as binary (null as empty) and the priority."""
    content = sanitized_text() if content is None else coalesce(content, lit(""))
    return content.cast("binary"), lit(0) if priority is None else priority
