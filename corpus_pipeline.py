"""Pipeline that filters, deduplicates and tokenizes raw documents into a training corpus.

Each stage takes the session, the previous stage's output and the input table directory. Filter
stages return rows unmodified. The first stage drops texts with no letters; the second drops rows
with a null id and duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.bpe import encode_documents
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.language_id import filter_by_language, train_language_model
from starloom.llm.pretokens import resolve_tokenizer_path
from starloom.llm.queries import ENCODING_TOKENIZER, whitespace_dedup_rule, read_table
from starloom.sources.filesystem import materialize, scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in the languages learned from the ``lang`` column."""
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return drop_exact_duplicates(docs, *whitespace_dedup_rule())


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids and their decoded text."""
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path(ENCODING_TOKENIZER), decode=True
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "decoded")


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing the output of each."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
