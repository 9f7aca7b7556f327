"""Test passage deduplication against a brute-force sliding window search, using synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.count_min import CountMinSketch
from starloom.llm.parcels import PACKED_BLOCK_SCHEMA
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.tasks import map_batches
from tests.llm.corpus import create_documents_df, generate_duplicate_texts, split_words
from tests.support.plans import count_shuffles
from tests.support.rows import row_multiset


def get_expected_retained_words(texts, window):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words, removed = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        expected[doc_id] = (len(words), len(removed), retained_words)
    return expected


@pytest.mark.parametrize(
    ("window", "options"),
    [(20, {}), (20, {"broadcast_bytes": 0}), (3, {}), (6, {"anchor": 1})],
)
@pytest.mark.usefixtures("many_buckets")
def test_removes_only_later_occurrences_of_repeated_windows(
    strained_spark, window, options
):
    texts = generate_duplicate_texts()
    cleaned_df = remove_repeated_passages(
        create_documents_df(strained_spark, texts.items()), window, **options
    )
    actual = {
        r.doc_id: (r.n_words, r.n_removed, split_words(r.kept_text))
        for r in cleaned_df.collect()
    }
    assert actual == get_expected_retained_words(texts, window)


def test_preserves_whitespace_and_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, " a b\nc "),
        (1, " a b\nc "),
        (2, "x\n\na b c y\tz"),
        (2, "x a"),
        (None, "a b c"),
    ]
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows), 3)
    assert row_multiset(cleaned_df, "doc_id", "kept_text", "`a.b`") == row_multiset(
        (*row, "extra") for row in [*rows[:2], (2, "x\n\ny\tz"), (2, "x "), rows[-1]]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_empty_or_null_input(spark, rows):
    cleaned_rows = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert [(row.kept_text, row.removed_words) for row in cleaned_rows] == [
        ("", [])
    ] * len(rows)


def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    keys_df = spark.createDataFrame(
        pa.table({"key": np.append(keys, keys[:500])})
    ).repartition(3)
    sketch = CountMinSketch.for_keys(len(keys))
    partials = map_batches(
        keys_df,
        lambda batches: (sketch.partial(batch["key"].to_numpy()) for batch in batches),
        PACKED_BLOCK_SCHEMA,
    )
    may_repeat = sketch.may_repeat(sketch.collect(sketch.merge(partials)), keys)
    assert may_repeat[:500].all()
    assert may_repeat[500:].mean() < 0.03


def test_text_is_not_shuffled_when_removals_fit_broadcast_limit(strained_spark):
    docs = create_documents_df(strained_spark, [(1, "a b c"), (2, "x a b c")])
    assert count_shuffles(remove_repeated_passages(docs, 3)) == count_shuffles(docs)


def test_multi_block_sketch_probes_match_collected_sketch(spark):
    unique_keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    keys = np.concatenate(
        [unique_keys, unique_keys[:500], np.repeat(unique_keys[0], 2_000)]
    )
    rows = pa.table({"doc_id": np.arange(len(keys)), "key": keys})
    keys_df = spark.createDataFrame(rows).repartition(3)
    sketch = CountMinSketch(lines=50_000)
    partials = map_batches(
        keys_df,
        lambda batches: (sketch.partial(batch["key"].to_numpy()) for batch in batches),
        PACKED_BLOCK_SCHEMA,
    )
    probes = map_batches(
        keys_df,
        lambda batches: (sketch.probes(*map(np.array, batch)) for batch in batches),
        PACKED_BLOCK_SCHEMA,
    )
    merged = sketch.merge(partials)
    expected_ids = np.flatnonzero(sketch.may_repeat(sketch.collect(merged), keys))
    result_df = sketch.where_may_repeat(merged, probes)
    assert row_multiset(result_df) == row_multiset(
        zip(expected_ids.tolist(), sketch.shortened(keys[expected_ids]).tolist())
    )
