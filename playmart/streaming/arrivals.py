"""Stream a feed's loads from a landing directory.

Rows can arrive arbitrarily late, so no watermark could safely evict state. The streams keep their
state in tables instead of the state store. Every write is tagged with its micro-batch, which makes
replays idempotent: after a restart, only the missing writes are applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas.spec import TableSpec
from playmart.sources.archive import get_archive_ddl
from playmart.sources.tables import TableFolder


def start_feed_stream(
    tables: TableFolder,
    feed: TableSpec,
    landing_dir: str,
    apply_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``apply_batch(df, tag)`` on new Parquet files in ``landing_dir``.

    Loads must appear atomically and in order, e.g. by renaming a finished subfolder into place.
    With a ``trigger_interval`` such as ``"5 minutes"``, the stream keeps running; otherwise it
    processes the available files and stops. Either way, the next run resumes from the checkpoint.
    """
    spark = tables.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch ids but also changes the query id, so tags stay unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(batch_df, f"{query_id}-{batch_id}")

    # By default, the file source skips files more than a week older than the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    stream_df = reader.schema(get_archive_ddl(feed)).parquet(landing_dir)
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{tables.path}/_streams/{feed.name}")
