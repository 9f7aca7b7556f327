"""Tests for the pipeline, using a synthetic corpus with rows for every filter stage to drop."""

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from starloom.sources.filesystem import materialize
from tests.llm.corpus import create_documents_df, generate_text, replace_random_words
from tests.support.rows import row_multiset, create_df

BENCHMARK_ITEM = generate_text(1, 30)
ROWS = [
    (1, generate_text(2, 200)),
    (2, generate_text(3, 100_000)),
    (3, generate_text(4, 50)),
    (3, generate_text(4, 50)),
    (4, None),
    (5, "1 2 3"),
    (6, generate_text(2, 200).replace(" ", "\n")),
    (7, replace_random_words(generate_text(2, 200), 1, 0)),
    (8, f"{generate_text(5, 80)} {BENCHMARK_ITEM}"),
    (None, generate_text(6, 50)),
]
EXPECTED_IDS_BY_STAGE = [
    [1, 2, 3, 3, 6, 7, 8, None],
    [1, 2, 3, 7, 8],
    [1, 2, 3, 8],
    [1, 2, 3],
]


def write_tables(spark, folder, rows):
    docs = create_documents_df(spark, rows).withColumn(
        "lang", when(col("doc_id") != 3, "aa")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark = create_df(
        spark, {"item_id": "bigint", "text": "string"}, [(1, BENCHMARK_ITEM)]
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_filter_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    input_df = docs = write_tables(spark, tmp_path, ROWS)
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], EXPECTED_IDS_BY_STAGE, strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        assert row_multiset(docs, "doc_id") == row_multiset(
            (doc_id,) for doc_id in expected_ids
        )
    assert row_multiset(docs) <= row_multiset(input_df)


@pytest.mark.parametrize(
    ("rows", "kept"), [(ROWS, EXPECTED_IDS_BY_STAGE[-1]), ([], [])]
)
def test_pipeline_returns_tokenized_clean_documents(spark, tmp_path, rows, kept):
    write_tables(spark, tmp_path, rows)
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result) == kept
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in result)
