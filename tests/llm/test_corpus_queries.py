"""Tests for the built-in corpus queries, run on the data extracts."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.pretokens import read_tokenizer_definition, resolve_tokenizer_path
from starloom.queries.statements import read_query_sql
from tests.llm.test_suffix_dedup import kept_bytes
from tests.support.duck import assert_matches_sql
from tests.support.rows import row_multiset


@pytest.fixture(scope="module")
def texts(spark, small_extract):
    docs = queries.read_table(spark, small_extract, "documents")
    return dict(docs.select("doc_id", "text").collect())


@pytest.fixture(scope="module")
def larger_extract(data_folder):
    return str(data_folder / "sf0.01")


def sha256_hex(content):
    return hashlib.sha256(content).hexdigest()


def library(spark, name):
    return Tokenizer.from_str(
        read_tokenizer_definition(spark, resolve_tokenizer_path(name))
    )


def held_out_accuracy(predictions, labels, is_correct_expr):
    held_out_df = predictions.where("held_out").join(labels, "doc_id")
    return held_out_df.agg(avg(expr(is_correct_expr).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicates, queries.repeated_passages, queries.near_duplicates],
)
def test_deduplication_matches_reference_sql(spark, larger_extract, query):
    assert_matches_sql(
        query(spark, larger_extract), read_query_sql(query), larger_extract
    )


def test_repeated_strings_match_brute_force(spark, small_extract, texts):
    expected = []
    for doc_id, (retained, spans) in kept_bytes(texts, 200).items():
        size = len(texts[doc_id].encode())
        expected.append(
            (doc_id, size, size - len(retained), len(spans), sha256_hex(retained))
        )
    assert row_multiset(queries.repeated_strings(spark, small_extract)) == row_multiset(
        expected
    )


def test_token_counts_match_reference_tokenizer(spark, small_extract, texts):
    tokenizer = library(spark, queries.COUNTING_TOKENIZER)
    counts = {doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()}
    assert row_multiset(
        queries.document_token_counts(spark, small_extract)
    ) == row_multiset(
        (n, len(texts[n].encode()), count, count > 512) for n, count in counts.items()
    )


def test_token_round_trip_matches_reference_tokenizer(spark, small_extract, texts):
    tokenizer = library(spark, queries.ENCODING_TOKENIZER)
    encoded = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    assert row_multiset(queries.token_round_trip(spark, small_extract)) == row_multiset(
        (
            n,
            len(ids),
            sha256_hex(np.array(ids, "<u4")),
            sha256_hex(tokenizer.decode(ids, False).encode()),
        )
        for n, ids in encoded.items()
    )


def test_flags_documents_containing_benchmark_items(spark, small_extract, texts):
    items = queries.read_table(spark, small_extract, "benchmark").collect()
    expected_item_ids = {
        doc_id: [
            item.item_id for item in items if item.text.casefold() in text.casefold()
        ]
        for doc_id, text in texts.items()
    }
    actual = queries.benchmark_leaks(spark, small_extract).collect()
    assert any(expected_item_ids.values())
    assert {row.doc_id: row.item_ids for row in actual} == expected_item_ids
    assert all(row.contaminated == bool(row.item_ids) for row in actual)


def test_language_accuracy_on_held_out_documents(spark, larger_extract):
    labels = queries.read_table(spark, larger_extract, "documents")
    predictions = queries.document_languages(spark, larger_extract)
    assert held_out_accuracy(predictions, labels, "lang_pred = lang") > 0.98


def test_quality_accuracy_on_held_out_documents(spark, larger_extract):
    labels = queries.read_table(spark, larger_extract, "labels")
    predictions = queries.quality_scores(spark, larger_extract)
    assert held_out_accuracy(predictions, labels, "predicted = quality") > 0.95
