"""Test benchmark matching against full alignment, using synthetic items, documents and edits."""

import random
import re

import numpy as np
import pytest

from starloom.llm import qgrams
from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.qgrams import MatchRule, PassageIndex
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_text
from tests.support.rows import row_multiset, create_df

ITEM_COLUMNS = {"item_id": "bigint", "text": "string"}
SHORT = generate_text(1, 20)
LONG = generate_text(2, 150)
BENCHMARK_ITEMS = [
    (1, SHORT),
    (1, SHORT),
    (2, LONG),
    (3, None),
    (4, "one"),
    (None, generate_text(3, 20)),
]
CLEAN_ROWS = [
    *enumerate(ODD_TEXTS),
    (10, SHORT[:60]),
    (11, SHORT[60:]),
    (12, generate_text(4, 500)),
]
CONTAMINATED_ROWS = [
    (20, f"{generate_text(5, 200_000)} {SHORT}"),
    (21, SHORT.upper().replace(" ", "!!\n")),
    (22, f"before {LONG[300:560]} after"),
    (23, f"{SHORT[:40]}XX{SHORT[40:]}"),
    (23, f"{SHORT[:40]}XX{SHORT[40:]}"),
    (24, generate_text(3, 20)),
    (None, SHORT),
]


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "x", "x" + text[index]]) + text[index + 1 :]
        )
    return text


def min_edit_distance(passage, text):
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        substitution_costs = costs[:-1] + (chars != char)
        candidate_costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, substitution_costs)
        )
        costs = np.minimum.accumulate(candidate_costs - offsets) + offsets
    return costs.min()


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(3, 0.25, 40, 10), MatchRule(error_rate=0)]
)
@pytest.mark.parametrize("hits_at_once", [200, 1 << 21])
def test_qgram_filter_and_banded_alignment_find_all_matches(
    monkeypatch, rule, hits_at_once
):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    items = [
        generate_text(seed, num_words) for seed, num_words in enumerate([5, 9, 16, 40])
    ]
    texts = [
        generate_text(100 + n, n % 3 * 5)
        + apply_random_edits(item, len(item) * n // 100, rng)
        + generate_text(-n, n % 2)
        for item in items
        for n in range(0, 30, 2)
    ]
    expected = {}
    for text_index, text in enumerate(texts):
        normalized = "".join(f"{word} " for word in re.findall(r"\w+", text))
        for item_index, item in enumerate(items):
            starts = rule.passage_starts(len(item))
            passages = [item[start : start + rule.passage_length] for start in starts]
            edits = min(min_edit_distance(passage, normalized) for passage in passages)
            if edits <= rule.budget(len(passages[0])):
                expected[text_index, item_index] = edits
    actual = {}
    for matches in PassageIndex(items, rule).matches(texts):
        for text, item, edits in zip(*matches):
            actual[text, item] = min(edits, actual.get((text, item), edits))
    assert actual == expected
    assert len(items) <= len(actual) < len(texts) * len(items)


@pytest.mark.parametrize("index_characters", [600, 10**6])
def test_detects_edited_case_changed_and_partial_leaks(spark, index_characters):
    docs = create_documents_df(spark, CLEAN_ROWS + CONTAMINATED_ROWS)
    benchmark = create_df(spark, ITEM_COLUMNS, BENCHMARK_ITEMS)
    matches_df = find_contamination(docs, benchmark, index_characters=index_characters)
    assert row_multiset(matches_df) == row_multiset(
        [(20, 1, 0), (21, 1, 0), (22, 2, 0), (23, 1, 2), (24, None, 0)]
    )


def test_drop_contaminated_preserves_clean_documents(strained_spark):
    benchmark = create_df(strained_spark, ITEM_COLUMNS, BENCHMARK_ITEMS)
    cleaned_df = drop_contaminated(
        create_documents_df(strained_spark, CLEAN_ROWS + CONTAMINATED_ROWS), benchmark
    )
    assert row_multiset(cleaned_df) == row_multiset(
        create_documents_df(strained_spark, CLEAN_ROWS)
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_df(spark, ITEM_COLUMNS, BENCHMARK_ITEMS)
    ).isEmpty()
    assert find_contamination(
        create_documents_df(spark, CLEAN_ROWS), create_df(spark, ITEM_COLUMNS, [])
    ).isEmpty()
