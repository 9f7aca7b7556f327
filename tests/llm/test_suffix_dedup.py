"""Test induced sorting and repeated string removal against brute force, using synthetic texts."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.induced_sorting import sort_suffixes
from starloom.llm.spill import MemoryBudget
from starloom.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    generate_duplicate_texts,
)
from tests.support.rows import row_multiset

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=60
).map(bytes)
PERIODIC_BYTES = st.builds(
    lambda pattern, repeats, suffix: pattern * repeats + suffix,
    SMALL_ALPHABET_BYTES,
    st.integers(1, 6),
    SMALL_ALPHABET_BYTES,
)


@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(
    text=st.binary(min_size=1) | SMALL_ALPHABET_BYTES | PERIODIC_BYTES,
    limit=st.sampled_from([1, 7, 400]),
    space=st.sampled_from(
        [MemoryBudget(memory=64, block=3), MemoryBudget(block=20), MemoryBudget()]
    ),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, limit, space):
    starts, lcp = np.hstack(
        list(sort_suffixes(np.frombuffer(text, np.uint8), limit, space))
    )
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [text[start:] for start in starts] == suffixes
    pairs = zip([b"", *suffixes], suffixes)
    assert lcp.tolist() == [
        min(len(os.path.commonprefix(pair)), limit) for pair in pairs
    ]


def test_sort_spills_to_disk_when_shard_exceeds_memory_budget(tmp_path):
    data = np.frombuffer(generate_text(0, 250_000).encode(), np.uint8)
    expected = np.hstack(list(sort_suffixes(data, 50, MemoryBudget())))
    tracemalloc.start()
    offset = 0
    for block in sort_suffixes(data, 50, MemoryBudget(1 << 17, 1 << 13, str(tmp_path))):
        assert np.array_equal(block, expected[:, offset : offset + block.shape[1]])
        offset += block.shape[1]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert offset == len(data)
    assert peak < expected.nbytes / 2
    assert not list(tmp_path.iterdir())


def kept_bytes(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def get_substrings(text):
        return [text[start : start + length] for start in range(len(text) - length + 1)]

    counts = Counter(
        substring for text in encoded.values() for substring in get_substrings(text)
    )
    expected = {}
    for doc_id, text in encoded.items():
        removed = np.zeros(len(text), bool)
        for start, substring in enumerate(get_substrings(text)):
            if counts[substring] > 1:
                removed[start : start + length] = True
        removed_spans = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).reshape(-1, 2)
        expected[doc_id] = (
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
            removed_spans.tolist(),
        )
    return expected


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (200, {}),
        (200, {"crowded_pieces": 3, "shard_bytes": 20_000}),
        (17, {"anchor": 12, "space": MemoryBudget(memory=10_000, block=2_000)}),
    ],
)
@pytest.mark.usefixtures("many_buckets")
def test_removes_exactly_the_repeated_strings(strained_spark, length, options):
    texts = generate_duplicate_texts()
    cleaned_df = remove_repeated_strings(
        create_documents_df(strained_spark, texts.items()), length, **options
    )
    actual = {
        r.doc_id: (r.kept_bytes, list(map(list, r.removed_bytes)))
        for r in cleaned_df.collect()
    }
    assert actual == kept_bytes(texts, length)


def test_matches_can_overlap_but_never_cross_document_boundaries(spark):
    rows = [
        (1, "abc"),
        (2, "def"),
        (3, "bcde"),
        (4, "xxxxx"),
        (5, "yyyy"),
        (None, "bcde"),
    ]
    cleaned_df = remove_repeated_strings(
        create_documents_df(spark, [*rows, *[(6, "same")] * 2], 1), 4
    )
    expected = [(n, b"" if n == 4 else text.encode()) for n, text in rows] + [
        (6, b"")
    ] * 2
    assert row_multiset(cleaned_df, "doc_id", "kept_bytes") == row_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_empty_or_null_input(spark, rows):
    cleaned_rows = remove_repeated_strings(create_documents_df(spark, rows)).collect()
    assert [(row.kept_bytes, row.removed_bytes) for row in cleaned_rows] == [
        (b"", [])
    ] * len(rows)
