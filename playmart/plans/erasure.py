"""Process user erasure requests, deleting user records, history and listening data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import date_key
from playmart.normalized.corrections import CORRECTED_SESSIONS
from playmart.normalized.orphans import HELD_SESSIONS
from playmart.operators.joins import (
    semi_join,
    skew_aware_join,
    anti_join,
    split_by_candidate_keys,
)
from playmart.operators.ranking import filter_not_null
from playmart.schemas import feeds
from playmart.schemas.normalized import SESSIONS, USERS
from playmart.schemas.spec import TableSpec
from playmart.schemas.warehouse import DIM_USER, FACT_LISTENS
from playmart.session import run_concurrently
from playmart.sources.csv import parse_records
from playmart.sources.scratch import materialize, materialized
from playmart.sources.tables import Table, TableFolder
from playmart.streaming.sessions import KEYLESS_SESSIONS
from playmart.streaming.summaries import SITTINGS
from playmart.streaming.users import USER_HISTORY
from playmart.warehouse.engagement import recompute_engagement
from playmart.warehouse.listens import LISTENS_BY_CONTENT, WAITING_LISTENS

_FEEDS_WITH_USERS = (feeds.USERS, feeds.SESSIONS)
_WITH_USER_ID = (
    HELD_SESSIONS,
    CORRECTED_SESSIONS,
    KEYLESS_SESSIONS,
    SITTINGS,
    USER_HISTORY,
    *map(feeds.staging_of, _FEEDS_WITH_USERS),
    USERS,
)


class ErasureResult(NamedTuple):
    """The ``erased_sessions`` count per ``date_key`` and the directories that may still hold erased rows."""

    sessions: DataFrame
    leftovers: list[str]


def erase_users(
    spark: SparkSession,
    tables_dir: str,
    warehouse_dir: str,
    users: DataFrame,
    run_at: datetime,
) -> ErasureResult:
    """Delete every ``user_id`` in ``users`` from both data models and recompute engagement.

    Only the affected partitions are rewritten. Derived rows are deleted before the rows used to look
    them up, so an interrupted erasure can be completed by rerunning it. Streaming summaries are
    rebuilt from the remaining sessions in their stream's next batch.

    Obsolete files are removed if this process wrote them. Those from earlier runs are returned in
    ``leftovers``, and the erasure is complete only once the caller has removed them.
    """
    tables = TableFolder(spark, tables_dir)
    warehouse = TableFolder(spark, warehouse_dir)
    obsolete_dirs: list[str] = []

    def delete_from_table(
        folder: TableFolder, spec: TableSpec, keys_to_delete: DataFrame, **options
    ) -> None:
        if spec in folder:
            obsolete_dirs.extend(_delete_rows(folder[spec], keys_to_delete, **options))

    with materialized(
        filter_not_null(users, "user_id").select("user_id").distinct()
    ) as user_ids:
        sessions = tables[SESSIONS].read()
        erased_sessions = semi_join(sessions, user_ids)
        remaining_sessions = anti_join(sessions, user_ids)
        by_day = erased_sessions.groupBy(
            date_key("start_session_time").alias("date_key")
        )
        daily_counts = materialize(by_day.agg(F.count("*").alias("erased_sessions")))
        user_versions = skew_aware_join(
            warehouse[DIM_USER].read(), user_ids, "user_id", "left_semi"
        )
        with materialized(
            user_versions.selectExpr("surrogate_id AS user_sk")
        ) as surrogate_keys:
            fact_steps = [
                partial(delete_from_table, warehouse, spec, surrogate_keys)
                for spec in (FACT_LISTENS, LISTENS_BY_CONTENT)
            ]
            engagement_step = partial(
                recompute_engagement,
                warehouse,
                remaining_sessions,
                erased_sessions,
                run_at,
            )
            run_concurrently(spark, [engagement_step, *fact_steps])
        delete_from_table(tables, SESSIONS, user_ids, keep_tag=False)
        steps = [
            partial(delete_from_table, warehouse, spec, user_ids)
            for spec in (WAITING_LISTENS, DIM_USER)
        ]
        steps += [
            partial(delete_from_table, tables, spec, user_ids) for spec in _WITH_USER_ID
        ]
        for feed in _FEEDS_WITH_USERS:
            add_user_id = partial(_with_user_id, feed=feed)
            steps.append(
                partial(
                    delete_from_table,
                    tables,
                    feeds.build_quarantine_spec(feed),
                    user_ids,
                    prepare=add_user_id,
                )
            )
        run_concurrently(spark, steps)
    return ErasureResult(daily_counts, sorted(obsolete_dirs))


def _delete_rows(
    table: Table,
    keys_to_delete: DataFrame,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    keep_tag: bool = True,
) -> list[str]:
    """Delete the rows that match ``keys_to_delete`` and return the remaining obsolete directories.

    Keeping the last tag lets a stream resume where it left off; a new tag makes readers start over.
    """
    tag = table.last_tag() if keep_tag else ""
    existing_df = prepare(table.read())
    if table.spec.partition_by is not None:
        partitions = table.partitions_of(semi_join(existing_df, keys_to_delete))
        candidate_df, unaffected_df = split_by_candidate_keys(
            prepare(table.read(partitions)), keys_to_delete
        )
        retained_df = skew_aware_join(
            candidate_df, keys_to_delete, keys_to_delete.columns, "left_anti"
        )
        table.replace_partitions(
            retained_df.select(*table.spec.columns), partitions, tag, unaffected_df
        )
    elif not semi_join(existing_df, keys_to_delete).isEmpty():
        table.replace(
            anti_join(existing_df, keys_to_delete).select(*table.spec.columns), tag
        )
    return table.remove_own_obsolete()


def _with_user_id(quarantined: DataFrame, feed: TableSpec) -> DataFrame:
    records = quarantined.select("record_no", "csv_text", F.struct("*").alias("kept"))
    return parse_records(records, feed).select("kept.*", "user_id")
