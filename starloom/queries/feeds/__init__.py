"""Raw feed queries: pending files, data profiling and ingestion into typed silver tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, lit

from starloom.functions.casts import parse_float, trim_text, parse_integer
from starloom.model import Feed, Store
from starloom.operators.conform import count_copies, drop_null_keys, union_all
from starloom.operators.history import latest_snapshot
from starloom.plans import silver, upload_load
from starloom.quality import fields, files
from starloom.session import run_concurrently
from starloom.sources import ledger
from starloom.sources.extract import Extract
from starloom.sources.filesystem import materialize
from starloom.sports import ATHLETES, DIM_ATHLETE, FEEDS, RESULTS


def batch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's pending files in load order, flagging the latest and late-arriving ones."""
    extract = Extract(spark, folder)
    return ledger.build_load_queue(extract.listing(), extract.ledger(), FEEDS)


def newest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest upload and the upload count for each feed."""
    return ledger.latest_file_per_feed(Extract(spark, folder).uploads(), FEEDS)


def unprocessed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List raw and uploaded files missing from the ledger, including unrecognized files."""
    extract = Extract(spark, folder)
    listing = extract.listing().unionByName(extract.uploads().drop("csv_text"))
    return ledger.filter_unprocessed(listing, extract.ledger())


def upload_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload's header and row structure against its feed schema before loading."""
    return files.check_uploads(Extract(spark, folder).uploads(), FEEDS)


def upload_results_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest result uploads into a typed table using per-file headers; quarantine invalid data."""
    extract = Extract(spark, folder)
    return upload_load.ingest_uploads(
        extract.new_lake(), RESULTS, extract.uploads()
    ).rows


def upload_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Append athlete uploads with schema evolution and return them with country and club."""
    extract = Extract(spark, folder)
    df = upload_load.append_evolving_uploads(
        extract.new_lake(), ATHLETES, extract.uploads()
    ).rows
    new_columns = ("country", "club")
    defaults = {
        name: lit(None).cast("string") for name in new_columns if name not in df.columns
    }
    return df.withColumns(defaults).select("file_name", *ATHLETES.columns, *new_columns)


def athlete_silver_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write one typed row per athlete and file to silver, flagging conflicting duplicates."""
    extract = Extract(spark, folder)
    return silver.store_member_batches(
        extract.new_lake(), DIM_ATHLETE, extract.raw(ATHLETES)
    ).rows


def results_silver_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed results to silver, deduplicated within each file."""
    extract = Extract(spark, folder)
    return silver.store_record_batches(
        extract.new_lake(), RESULTS, extract.raw(RESULTS)
    ).rows


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows with a missing key or an unparseable number, and count the invalid values."""
    extract = Extract(spark, folder)
    lake = extract.new_lake()

    def validate(feed: Feed) -> DataFrame:
        return fields.summarize_problems(
            silver.validate_feed(lake, feed, extract.raw(feed)), feed
        )

    return union_all(
        run_concurrently(spark, *(partial(validate, feed) for feed in FEEDS))
    )


def feed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile completeness, cardinality and range per column and file to detect data drift."""
    extract = Extract(spark, folder)
    return union_all(fields.profile_columns(extract.raw(feed), feed) for feed in FEEDS)


def redelivered_batches(
    spark: SparkSession, folder: str, store: Store = materialize
) -> DataFrame:
    """Find files redelivered under another name, which the name-based ledger cannot detect."""
    extract = Extract(spark, folder)
    return files.find_redeliveries({feed: extract.raw(feed) for feed in FEEDS}, store)


def typed_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row of the athlete feed with numbers parsed and strings trimmed."""
    return Extract(spark, folder).typed(ATHLETES)


def keyed_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed results with no nulls in their athlete or games key columns."""
    return drop_null_keys(Extract(spark, folder).typed(RESULTS), RESULTS.keys)


def latest_athletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each athlete across the entire feed."""
    return latest_snapshot(Extract(spark, folder).typed(ATHLETES), DIM_ATHLETE)


def distinct_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct result in the feed with its occurrence count."""
    return count_copies(Extract(spark, folder).typed(RESULTS).select(*RESULTS.columns))


def number_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Show how each distinct raw value in the athlete feed's numeric columns is parsed."""
    columns = [
        name for name, sql_type in ATHLETES.columns.items() if sql_type != "string"
    ]
    long_df = (
        Extract(spark, folder)
        .raw(ATHLETES)
        .unpivot([], columns, "column_name", "raw_value")
    )
    raw_value = col("raw_value")
    parsed_columns = {
        "as_whole": parse_integer(raw_value),
        "as_double": parse_float(raw_value),
    }
    return count_copies(long_df, "row_count").withColumns(parsed_columns)


def padded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strings in the results feed that trimming changes, with their cleaned values."""
    columns = [
        name for name, sql_type in RESULTS.columns.items() if sql_type == "string"
    ]
    long_df = (
        Extract(spark, folder)
        .raw(RESULTS)
        .unpivot([], columns, "column_name", "raw_value")
    )
    trimmed_df = long_df.withColumn("typed_value", trim_text(col("raw_value")))
    return count_copies(
        trimmed_df.where(~equal_null("raw_value", "typed_value")), "row_count"
    )
