"""Test the Jaccard similarity join against an all-pairs comparison, using synthetic texts."""

from itertools import combinations

import numpy as np
import pytest

from starloom.llm import jaccard_join
from starloom.llm.jaccard_join import (
    SimilarityRule,
    choose_required_matches,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    generate_duplicate_texts,
    replace_random_words,
    split_words,
)
from tests.support.rows import row_multiset


def build_corpus():
    """Extend the duplicate corpus with similarity edge cases.

    Adds chains in which only neighbouring texts are similar, and pairs at the threshold.
    """
    chains = {step: generate_text(70 + step, 320).split() for step in (3, 5, 6, 7, 8)}
    threshold_words = [f"w{n}" for n in range(104)]
    texts = [
        *(
            " ".join(chains[step][start : start + 80])
            for step in chains
            for start in range(0, 240, step)
        ),
        *(
            replace_random_words(generate_text(8, 150), seed % 7, seed)
            for seed in range(60)
        ),
        *(" ".join(threshold_words[:size]) for size in (104, 84, 67)),
        *("Short TEXT", "short\ttext", "short", "É b", "é b"),
    ]
    return generate_duplicate_texts() | dict(enumerate(texts, 1_000))


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    for (low_id, low_shingles), (high_id, high_shingles) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        intersection_size = len(low_shingles & high_shingles)
        union_size = len(low_shingles) + len(high_shingles) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield high_id, low_id, intersection_size / union_size


@pytest.mark.parametrize(
    "rule", [SimilarityRule(), SimilarityRule(50, 2, crowded_docs=10)]
)
@pytest.mark.usefixtures("many_buckets")
def test_clusters_match_connected_components_of_similar_pairs(spark, rule):
    shingle_sets = {
        doc_id: get_shingles(text, rule.shingle_words)
        for doc_id, text in build_corpus().items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for high_id, low_id, _ in brute_force_similar_pairs(shingle_sets, rule.percent):
        merged = components[high_id] | components[low_id]
        components |= dict.fromkeys(merged, merged)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, build_corpus().items()), rule
    )
    assert row_multiset(clusters_df) == row_multiset(
        (n, len(shingle_sets[n]), min(components[n])) for n in shingle_sets
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(strained_spark):
    shingle_sets = {
        doc_id: get_shingles(text, 5) for doc_id, text in build_corpus().items()
    }
    min_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items())[::-1]
        if shingles
    }
    pairs_df, members_df = find_similar_pairs(
        create_documents_df(strained_spark, build_corpus().items())
    )
    assert row_multiset(members_df) == row_multiset(
        (n, len(shingles), min_ids.get(shingles))
        for n, shingles in shingle_sets.items()
    )
    assert row_multiset(pairs_df) == row_multiset(
        brute_force_similar_pairs({n: shingles for shingles, n in min_ids.items()}, 80)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("doc_id", "other.doc_id").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    rows = [(n, replace_random_words(generate_text(9, 200), 1, n)) for n in range(600)]
    assert row_multiset(
        cluster_near_duplicates(create_documents_df(spark, rows)), "component_id"
    ) == {(0,): 600}
    assert sum(candidate_counts) < 20 * len(rows)


def test_prefix_extends_only_while_next_token_cost_is_low():
    assert choose_required_matches(np.full(100, 3.0), 80, 6) == 6
    assert (
        choose_required_matches(np.append(np.full(22, 3.0), np.full(78, 1e6)), 80, 6)
        == 2
    )
    assert choose_required_matches(np.full(78, 1e6), 80, 6) == 1
    assert choose_required_matches(np.full(1, 3.0), 1, 1) == 1


def test_deduplication_keeps_smallest_id_per_cluster_and_handles_edge_cases(spark):
    text = generate_text(1, 100)
    expected = [
        (1, text),
        (1, text),
        (3, None),
        (4, ""),
        (5, text),
        (5, "another text under one id"),
    ]
    docs = create_documents_df(spark, [*expected, (2, text + " more"), (None, "no id")])
    assert row_multiset(drop_near_duplicates(docs)) == row_multiset(
        create_documents_df(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).isEmpty()
