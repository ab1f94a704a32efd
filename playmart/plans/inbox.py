"""Load pending CSV files into the normalized tables, accepting or rejecting each file as a whole."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.normalized.entities import MAIN_TABLE_BY_FEED, store_feed
from playmart.operators.constraints import (
    build_column_constraints,
    with_first_violation,
)
from playmart.operators.joins import skew_aware_join
from playmart.operators.merge import filter_new_keys, union_all, upsert
from playmart.operators.ranking import filter_not_null
from playmart.plans.staging import stage
from playmart.schemas import feeds
from playmart.schemas.spec import Field, TableSpec
from playmart.session import run_concurrently
from playmart.sources.csv import parse_records, read_records
from playmart.sources.files import SharedPath
from playmart.sources.scratch import cached, materialize
from playmart.sources.tables import TableFolder

REJECTED_FILES = TableSpec(
    "refused_files",
    (Field("feed", "string"), *feeds.LINEAGE_FIELDS, *feeds.REJECTION_FIELDS),
    key=("feed", "file_name"),
)

_ERROR_COLUMNS = ["file_name", "record_no", "reason", "column_name"]


@contextmanager
def read_inbox(spark: SparkSession, inbox_dir: str) -> Iterator[DataFrame]:
    """Yield the raw records of all files in an inbox whose subdirectories are named after feeds."""
    feed_dirs = [
        child
        for child in SharedPath(spark, inbox_dir).children()
        if child.name in feeds.BY_NAME
    ]
    if not feed_dirs:
        raise FileNotFoundError(
            f"{inbox_dir} has none of the folders {', '.join(feeds.BY_NAME)}"
        )
    with ExitStack() as stack:
        feed_dfs = []
        for feed_dir in feed_dirs:
            records = stack.enter_context(read_records(spark, str(feed_dir)))
            feed_dfs.append(records.withColumn("feed", F.lit(feed_dir.name)))
        yield union_all(feed_dfs)


def load_inbox(
    spark: SparkSession, records: DataFrame, tables_dir: str, loaded_at: datetime
) -> DataFrame:
    """Validate and load the records by source file, returning one status row per file.

    A file is rejected if any record is unparseable, has no id, duplicates an id in the same file or
    exceeds a length limit; its first error is logged in ``refused_files``. Accepted files insert new
    ids only, as if loaded sequentially in file name order. Foreign keys are not checked.
    """
    tables = TableFolder(spark, tables_dir)
    steps = (
        partial(
            _load_files,
            tables,
            feed,
            records.filter(F.col("feed") == feed.name),
            loaded_at,
        )
        for feed in feeds.ALL
    )
    file_results = union_all(run_concurrently(spark, steps))
    rejection_log = tables[REJECTED_FILES]
    merged_df = upsert(
        rejection_log.read(),
        file_results.select(*REJECTED_FILES.columns),
        REJECTED_FILES.key,
    )
    rejection_log.replace(filter_not_null(merged_df, "reason"))
    return file_results.select(
        "feed", "file_name", "records", F.isnull("reason").alias("accepted"), "inserted"
    )


def _load_files(
    tables: TableFolder, feed: TableSpec, records: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Load one feed's files and return each file's record count, first error and insert count."""
    record_counts = records.groupBy("feed", "file_name").agg(
        F.expr("count_if(record_no != 1) AS records")
    )
    with cached(parse_records(records, feed)) as parsed_df:
        staged_df = stage(tables, feed, parsed_df, loaded_at)
        file_status = materialize(
            record_counts.join(
                _find_first_errors(feed, parsed_df, staged_df), "file_name", "left"
            )
        )
    valid_files = file_status.filter("reason IS NULL").select("file_name")
    accepted_df = skew_aware_join(staged_df, valid_files, "file_name", "left_semi")
    status_with_counts = file_status.join(
        _count_new_ids_per_file(tables, feed, accepted_df), "file_name", "left"
    )
    file_results = materialize(status_with_counts.fillna(0, "inserted"))
    timestamped_df = accepted_df.withColumn("loaded_at", timestamp_literal(loaded_at))
    store_feed(tables, feed, timestamped_df, load_order="file_name")
    tables[feeds.staging_of(feed)].truncate()
    return file_results


def _find_first_errors(
    feed: TableSpec, parsed_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    (key,) = feed.key
    rules = [
        rule
        for rule in build_column_constraints(feed)
        if rule.name != "required" or rule.column == key
    ]
    duplicates_df = (
        filter_not_null(staged_df, key)
        .groupBy("file_name", key)
        .agg(F.count("*").alias("times"), F.max("record_no").alias("record_no"))
        .filter("times > 1")
        .withColumns({"reason": F.lit("repeated_id"), "column_name": F.lit(key)})
    )
    errors_df = union_all(
        filter_not_null(df, "reason").select(*_ERROR_COLUMNS)
        for df in (parsed_df, with_first_violation(staged_df, rules), duplicates_df)
    )
    return (
        errors_df.groupBy("file_name")
        .agg(F.min(F.struct(*_ERROR_COLUMNS)).alias("first"))
        .select("first.*")
    )


def _count_new_ids_per_file(
    tables: TableFolder, feed: TableSpec, accepted_df: DataFrame
) -> DataFrame:
    """Count new ids per file, attributing each id to the first file by name that contains it."""
    (key,) = feed.key
    existing_df = tables[MAIN_TABLE_BY_FEED[feed]].read()
    typed_key = F.col(key).cast(existing_df.schema[key].dataType).alias(key)
    first_file_per_id = accepted_df.groupBy(typed_key).agg(
        F.min("file_name").alias("file_name")
    )
    return (
        filter_new_keys(existing_df, first_file_per_id, [key])
        .groupBy("file_name")
        .agg(F.count("*").alias("inserted"))
    )
