"""Test the approximate queries against exact results."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from starloom.operators.statistics import find_frequent_values, weighted_quantiles
from starloom.queries import analytics
from starloom.queries.statements import with_common_tables
from tests.support.duck import connect
from tests.support.rows import create_df


@pytest.fixture(params=["sf0.1", "messy_extract", "empty_extract"])
def folder(request, data_folder):
    if request.param.startswith("sf"):
        return str(data_folder / request.param)
    return request.getfixturevalue(request.param)


def run_reference_query(folder, query):
    with connect(folder) as connection:
        return connection.sql(with_common_tables(query)).fetchall()


def test_approx_distinct_athletes_is_within_five_percent(spark, folder):
    groups = run_reference_query(
        folder,
        """
        SELECT ['year_sport', 'year', 'sport', 'total'][grouping(year, sport) + 1], year, sport,
               count(*), count(DISTINCT athlete_id)
        FROM typed_results WHERE athlete_id IS NOT NULL
        GROUP BY CUBE (year, sport) HAVING count(*) > 0
        """,
    )
    exact_counts = {group[:3]: group[3:] for group in groups}
    estimates = analytics.approx_distinct_athletes(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        row_count, athlete_count = exact_counts.pop((row.level, row.year, row.sport))
        assert row.row_count == row_count
        assert row.athletes == pytest.approx(athlete_count, rel=0.05, abs=2)


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, folder):
    count_rows = run_reference_query(
        folder,
        """
        SELECT name, value, count(*)
        FROM (UNPIVOT (SELECT athlete_id::VARCHAR AS athlete_id, city, sport, event
                       FROM typed_results) ON COLUMNS(*))
        GROUP BY ALL
        """,
    )
    exact_counts = {(column, value): count for column, value, count in count_rows}
    [(total_rows,)] = run_reference_query(folder, "SELECT count(*) FROM raw_results")
    hot_keys = analytics.approx_hot_keys(spark, folder).collect()
    for row in hot_keys:
        count = exact_counts.pop((row.column_name, row.key_value))
        assert count >= 0.005 * total_rows
        assert abs(row.estimated_rows - count) <= ceil(0.002 * total_rows)
        assert row.total_rows == total_rows
    assert all(count < 0.01 * total_rows for count in exact_counts.values())


def test_merges_frequency_sketches_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(90_000, numPartitions=300).selectExpr(
        "if(id % 3 = 0, 0, id) AS skewed", "CAST(NULL AS STRING) AS unfilled"
    )
    [hot_key] = find_frequent_values(df, df.columns, share=0.01).collect()
    assert hot_key == ("skewed", "0", pytest.approx(30_000, abs=90), 90_000)


def test_percentile_rank_error_is_within_one_percent(spark, folder):
    groups = run_reference_query(
        folder,
        """
        SELECT sport, sex, name, list(value ORDER BY value)
        FROM (UNPIVOT (FROM fact_results JOIN dim_athlete USING (athlete_sk)) ON height, weight)
        WHERE isfinite(value) AND value > 0
        GROUP BY ALL
        """,
    )
    values_by_group = {group[:3]: group[3] for group in groups}
    estimates = analytics.approx_physique_quantiles(spark, folder).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group.pop((row.sport, row.sex, row.measure))
        assert row.value_count == len(values)
        assert row.p10 <= row.p50 <= row.p90
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def test_high_weight_value_dominates_weighted_quantile(spark):
    rows = [("all", float(value), 1) for value in range(1000)] + [
        ("all", 5000.0, 10**12)
    ]
    weighted_df = create_df(
        spark, {"group": "string", "value": "double", "weight": "bigint"}, rows
    )
    quantiles_df = weighted_quantiles(
        weighted_df, ["group"], "value", "weight", {"p10": 0.1}
    )
    assert quantiles_df.collect() == [("all", 10**12 + 1000, 5000.0)]
