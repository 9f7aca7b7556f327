"""Tests for exact deduplication, using synthetic texts."""

import hashlib

import pytest

from starloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starloom.llm.queries import whitespace_dedup_rule
from tests.llm.corpus import create_documents_df, generate_text
from tests.support.rows import row_multiset

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    *((n, "a b") for n in range(40, 10, -1)),
    (50, "a \n b"),
    (51, "a\t\t b"),
    (52, "A b"),
    (3, None),
    (4, ""),
    (5, " "),
    (6, LONG_TEXT),
    (7, LONG_TEXT),
    (8, LONG_TEXT + "!"),
    (9, "twice"),
    (9, "twice"),
    (None, "a b"),
]


@pytest.mark.parametrize("hash_bytes", [16, 0])
def test_keeps_smallest_id_even_if_all_hashes_collide(strained_spark, hash_bytes):
    rows = [(doc_id, text or "") for doc_id, text in ROWS if doc_id is not None]
    expected = []
    for doc_id, text in rows:
        group = [other_id for other_id, other_text in rows if other_text == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, min(group), len(group), doc_id == min(group), digest))
    result_df = find_exact_duplicates(
        create_documents_df(strained_spark, ROWS), hash_bytes=hash_bytes
    )
    assert row_multiset(result_df) == row_multiset(expected)


def test_deduplication_keeps_one_unchanged_row_per_text(strained_spark):
    docs = create_documents_df(strained_spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, *whitespace_dedup_rule())
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df) == row_multiset(
        docs.where("doc_id IN (50, 52, 5, 6, 8, 9)").distinct()
    )


def test_rows_sharing_an_id_are_deduplicated_by_text(strained_spark):
    rows = [(1, "a b"), (2, "ab"), (2, "only here"), (3, "ab"), (3, "c d"), (4, "cd")]
    rows += [(5, "ef"), (5, "e f"), (5, "ef")]
    deduped_df = drop_exact_duplicates(
        create_documents_df(strained_spark, rows), *whitespace_dedup_rule()
    )
    expected = [(1, "a b"), (2, "only here"), (3, "c d"), (5, "e f")]
    assert row_multiset(deduped_df, "doc_id", "text") == row_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
