"""Tests for language identification, using mixtures of three synthetic languages."""

import pytest
from pyspark.sql.functions import col

from starloom.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support.plans import count_shuffles
from tests.support.rows import row_multiset, create_df

SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "sch ung ter ein äß",
    "cc": "ção que ro dad el",
}
LABELLED_COLUMNS = {"lang": "string", "text": "string"}


def generate_language_text(language, num_words, seed=99):
    return generate_text(seed, num_words, SYLLABLES[language])


ROWS = [
    (1, generate_language_text("aa", 50).upper()),
    (2, f"{generate_language_text('bb', 70)} {generate_language_text('cc', 30)}"),
    (
        3,
        f"{generate_language_text('aa', 40_000)} {generate_language_text('cc', 160_000)}",
    ),
    (4, f"{generate_language_text('cc', 300)} {generate_language_text('aa', 1)}"),
    (5, " ".join(generate_language_text(language, 50) for language in SYLLABLES)),
    (6, "日本語"),
    (7, None),
    (8, ""),
    (9, "12 + 3 = 15 🙂"),
    (None, generate_language_text("bb", 5)),
    (None, generate_language_text("bb", 5)),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, 200, seed))
        for language in SYLLABLES
        for seed in range(5)
    ]
    return train_language_model(
        create_df(spark, LABELLED_COLUMNS, [*rows, (None, "other"), ("aa", None)])
    )


def test_identifies_languages_and_their_proportions(spark, model):
    predictions = identify_languages(create_documents_df(spark, ROWS), model)
    assert count_shuffles(predictions) == 0
    rows_by_id = {row.doc_id: row for row in predictions.collect()}
    assert [rows_by_id[n].lang_pred for n in (1, 2, 3, 4, None)] == [
        "aa",
        "bb",
        "cc",
        "cc",
        "bb",
    ]
    assert rows_by_id[1].languages == {"aa": 1}
    assert rows_by_id[2].languages == pytest.approx({"bb": 0.7, "cc": 0.3}, abs=0.02)
    assert rows_by_id[3].score == pytest.approx(0.8, abs=0.02)
    assert rows_by_id[4].languages == {"cc": 1}
    assert rows_by_id[5].languages.keys() == SYLLABLES.keys()
    assert (rows_by_id[6].lang_pred, rows_by_id[6].score) == (
        "aa",
        pytest.approx(1 / 3),
    )
    for doc_id in (7, 8, 9):
        row = rows_by_id[doc_id]
        assert (row.lang_pred, row.score, row.languages) == ("und", 0, {})


def test_filter_preserves_rows_in_requested_languages(spark, model):
    docs = create_documents_df(spark, ROWS)
    assert row_multiset(filter_by_language(docs, model)) == row_multiset(
        docs.where("nvl(doc_id, 0) < 5")
    )
    assert row_multiset(
        filter_by_language(docs, model, ["cc"], 0.9), "doc_id"
    ) == row_multiset([(4,)])
    assert filter_by_language(docs.where(col("doc_id") > 6), model).isEmpty()


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    model = train_language_model(create_df(spark, LABELLED_COLUMNS, []))
    docs = create_documents_df(spark, ROWS)
    assert row_multiset(identify_languages(docs, model), "lang_pred") == {
        ("und",): len(ROWS)
    }
    assert filter_by_language(docs, model).count() == len(ROWS) - 3
