"""Parquet tables with atomic writes. See the ``writes`` module for the commit protocol."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playmart.operators.constraints import conform_to_schema
from playmart.operators.joins import fits_broadcast, split_by_candidate_keys
from playmart.operators.merge import (
    detect_changed_rows,
    assert_unique_key,
    upsert,
    prune_by_incoming_keys,
)
from playmart.operators.skew import compute_salt
from playmart.schemas.spec import TableSpec
from playmart.sources import writes
from playmart.sources.files import SharedPath, write_parquet
from playmart.sources.scratch import materialized, new_scratch_path
from playmart.sources.writes import PARTITION_COLUMN, Write, WriteLog

_SCHEMA_FILE = "_schema"
_COMPACTED_FILE_BYTES = 2**27

# Up to this many partitions, writing one file per partition per task is cheaper than a shuffle.
_SMALL_PARTITION_COUNT = 2

# Large inputs skip the shuffle if they would produce few files per task or many rows per file.
_SMALL_FILE_COUNT_PER_TASK = 8
_LARGE_FILE_ROW_COUNT = 2**16


class Table:
    """A Parquet table defined by a ``TableSpec``, created on first open if it does not exist.

    Writes accept an optional ``tag``, an idempotency key that lets a retried step check whether
    it has already committed.
    """

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = SharedPath(spark, base_dir) / spec.name
        self._writes = WriteLog(self.path)
        self._own_folders: list[SharedPath] = []
        self._create_if_absent()

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes are not visible."""
        return self._scan(self._writes.complete(), partitions)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching the given keys, possibly with some non-matching rows.

        The partition value must be derivable from the key.
        """
        stored_df = self.read()
        if fits_broadcast(stored_df):
            return stored_df
        if self.spec.partition_by is not None:
            stored_df = self.read(self.partitions_of(keys_df))
        return prune_by_incoming_keys(stored_df, keys_df, self.spec.key)

    def split_at(self, tag: str) -> tuple[DataFrame, DataFrame] | None:
        """Return the snapshot as of the tagged write and the rows appended since.

        Returns None if no write has the tag, or if any later write was not an append.
        """
        commits = self._writes.complete()
        split_index = max(
            (n for n, write in enumerate(commits, 1) if write.tag == tag), default=0
        )
        if not split_index or any(
            write.mode != writes.APPEND for write in commits[split_index:]
        ):
            return None
        return self._scan(commits[:split_index]), self._scan(commits[split_index:])

    def tags(self) -> list[str]:
        """Return committed write tags, oldest first. Untagged writes use their sequence number."""
        return [write.tag for write in self._writes.complete()]

    def last_tag(self) -> str:
        """Return the tag of the latest committed write, or an empty string if there is none."""
        return "".join(self.tags()[-1:])

    def partitions(self) -> set[int]:
        """Return the table's current partition values."""
        return {
            part.partition for part in writes.get_live_parts(self._writes.complete())
        } - {None}

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            row[0] for row in df.selectExpr(self.spec.partition_by).distinct().collect()
        }

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so each partition is written as one file, or several if it is large."""
        partitioned_df = df.withColumn(PARTITION_COLUMN, F.expr(self.spec.partition_by))
        return partitioned_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)

    def arranged(self, df: DataFrame, proxy_df: DataFrame | None = None) -> DataFrame:
        """Rebalance ``df`` if it is small or would otherwise be written as many small files.

        Estimating the file count takes one scan. Pass ``proxy_df`` to scan a cheaper DataFrame
        with the same distribution instead.
        """
        proxy_df = df if proxy_df is None else proxy_df
        if fits_broadcast(proxy_df):
            return self.gathered(df)
        layout_df = proxy_df.selectExpr(
            "spark_partition_id() AS task", f"{self.spec.partition_by} AS p"
        )
        few_files_sql = f"count(*) <= count(DISTINCT p) + {_SMALL_FILE_COUNT_PER_TASK} * count(DISTINCT task)"
        rows_per_file_df = layout_df.groupBy("task", "p").count()
        skip_shuffle = rows_per_file_df.selectExpr(
            f"{few_files_sql} OR avg(count) >= {_LARGE_FILE_ROW_COUNT}"
        ).first()[0]
        return df if skip_shuffle else self.gathered(df)

    def append(
        self,
        df: DataFrame,
        run_at: datetime | None = None,
        tag: str = "",
        gather: bool = True,
    ) -> int:
        """Append rows by column name, filling missing columns with defaults. Return the row count.

        Pass ``gather=False`` to skip the rebalance if ``df`` already went through ``arranged``.
        """
        folder = self._writes.next_folder(writes.APPEND, tag)
        row_count = self._write(
            conform_to_schema(df, self.spec, run_at), folder, gather=gather
        )
        if row_count:
            self._commit(folder)
        else:
            folder.delete()
        return row_count

    def upsert(
        self,
        df: DataFrame,
        keys_df: DataFrame | None = None,
        ignoring: Collection[str] = (),
    ) -> int:
        """Insert rows with new keys and update changed rows. Return the number inserted.

        Only partitions with an updated row are rewritten, and nothing is written if there are no
        changes. Rows that differ only in the ``ignoring`` columns are not updated. If ``df`` is
        small relative to the table, pass its keys as a cheap-to-read ``keys_df`` to prune the scan.
        """
        key = self.spec.key
        stored_df = self.read() if keys_df is None else self.read_near(keys_df)
        df = assert_unique_key(conform_to_schema(df, self.spec), key)
        if not self.tags():
            return self.append(df)
        compare_columns = [
            name for name in self.spec.attributes if name not in ignoring
        ]
        with materialized(
            detect_changed_rows(stored_df, df, key, compare_columns)
        ) as changes_df:
            inserts_df, updates_df = (
                changes_df.filter(condition).drop("is_new")
                for condition in ("is_new", "NOT is_new")
            )
            counts_by_is_new = dict(changes_df.groupBy("is_new").count().collect())
            if False in counts_by_is_new and self.spec.partition_by is None:
                candidates_df, unchanged_df = split_by_candidate_keys(
                    self.read(), updates_df.select(*key)
                )
                self.replace(
                    upsert(candidates_df, updates_df, key)
                    .unionByName(unchanged_df)
                    .unionByName(inserts_df)
                )
                return counts_by_is_new.get(True, 0)
            if False in counts_by_is_new:
                partitions = self.partitions_of(updates_df)
                candidates_df, unchanged_df = split_by_candidate_keys(
                    self.read(partitions), updates_df.select(*key)
                )
                self.replace_partitions(
                    upsert(candidates_df, updates_df, key),
                    partitions,
                    kept=unchanged_df,
                )
            return self.append(inserts_df) if True in counts_by_is_new else 0

    def replace(self, df: DataFrame, tag: str = "") -> int:
        """Overwrite the table with ``df``, which may be derived from it. Return the row count."""
        folder = self._writes.next_folder(writes.REPLACE, tag)
        row_count = self._write(conform_to_schema(df, self.spec), folder)
        self._commit(folder)
        return row_count

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[int],
        tag: str = "",
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``. Every row must belong to one of them.

        Pass unchanged stored rows separately as ``kept`` to copy them without a shuffle.
        """
        if not partitions:
            return
        folder = self._writes.next_folder(writes.PATCH, tag)
        df = conform_to_schema(df, self.spec)
        if len(partitions) > _SMALL_PARTITION_COUNT:
            df = self.gathered(df)
        if kept is not None:
            df = df.union(kept.select(*self.spec.columns))
        self._write(df, folder, gather=False)
        written_partitions = {part.partition for part in writes.list_parts(folder)} - {
            None
        }
        if unexpected_partitions := written_partitions.difference(partitions):
            raise ValueError(
                f"{self.spec.name}: rows belong in other partitions: {sorted(unexpected_partitions)}"
            )
        for empty_partition in set(partitions) - written_partitions:
            (folder / f"{PARTITION_COLUMN}={empty_partition}").mkdir()
        self._commit(folder)

    def truncate(self, tag: str = "") -> None:
        """Empty the table, keeping its schema, and delete the files written by this instance."""
        writes.mark_complete(self._writes.next_folder(writes.REPLACE, tag))
        while self._own_folders:
            self._own_folders.pop().delete()

    def compact(self) -> None:
        """Compact partitions that have at least twice as many files as their size requires."""
        commits = self._writes.complete()
        file_sizes = defaultdict(list)
        uncompacted_partitions = set()
        compacted_parts = {
            part
            for write in commits
            if write.mode == writes.COMPACT
            for part in write.parts
        }
        for part in writes.get_live_parts(commits):
            file_sizes[part.partition] += part.folder.data_files()
            if part not in compacted_parts:
                uncompacted_partitions.add(part.partition)
        target_file_counts = {
            p: ceil(sum(file_sizes[p]) / _COMPACTED_FILE_BYTES)
            for p in uncompacted_partitions
            if file_sizes[p]
        }
        to_compact = {
            p: target
            for p, target in target_file_counts.items()
            if len(file_sizes[p]) >= 2 * target
        }
        if to_compact:
            folder = self._writes.next_folder(writes.COMPACT, self.last_tag())
            self._write(self.read(to_compact), folder, to_compact)
            self._commit(folder)

    def remove_own_obsolete(self) -> list[str]:
        """Delete this process's superseded and uncommitted writes.

        Returns the remaining obsolete folders, which were written by other processes.
        """
        self._writes.remove_own_obsolete()
        return self._writes.obsolete_folders()

    def _create_if_absent(self) -> None:
        schema_path = self.path / _SCHEMA_FILE
        expected_schema = "\n".join(
            filter(None, (self.spec.ddl, self.spec.partition_by))
        )
        if not schema_path.exists():
            schema_path.write_text(expected_schema)
        elif (stored_schema := schema_path.read_text()) != expected_schema:
            raise ValueError(
                f"{self.path} holds a table with other columns or layout: {stored_schema}"
            )

    def _scan(
        self, commits: list[Write], partitions: Collection[int] | None = None
    ) -> DataFrame:
        folders = [
            str(part.folder)
            for part in writes.get_live_parts(commits)
            if partitions is None or part.partition in partitions
        ]
        if not folders:
            return create_empty_table(self.spark, self.spec)
        return self.spark.read.schema(self.spec.ddl).parquet(*folders)

    def _write(
        self,
        df: DataFrame,
        folder: SharedPath,
        file_counts: dict[int | None, int] | None = None,
        gather: bool = True,
    ) -> int:
        """Write ``df`` to ``folder`` and return the row count.

        ``file_counts`` caps the number of files per partition. If it is omitted and ``gather`` is
        False, the rows are written without a shuffle.
        """
        observation = Observation()
        partition_column = self.spec.partition_by and PARTITION_COLUMN
        if partition_column and gather and not file_counts:
            df = self.gathered(df)
        if partition_column:
            df = df.withColumn(partition_column, F.expr(self.spec.partition_by))
        if file_counts and partition_column:
            salt_counts = F.map_from_arrays(
                F.lit(list(file_counts)), F.lit(list(file_counts.values()))
            )
            df = df.repartition(
                partition_column, compute_salt(df, salt_counts[F.col(partition_column)])
            )
        elif file_counts:
            df = df.repartition(file_counts[None])
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        write_parquet(observed_df, folder, partition_column)
        return observation.get["rows"]

    def _commit(self, folder: SharedPath) -> None:
        writes.mark_complete(folder)
        self._own_folders.append(folder)


class TableFolder:
    """A collection of tables under one folder. Open one with ``TableFolder(spark, path)[spec]``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._opened: dict[TableSpec, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableFolder:
        """Create an empty table folder in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark))

    def __contains__(self, spec: TableSpec) -> bool:
        return (SharedPath(self.spark, self.path) / spec.name / _SCHEMA_FILE).exists()

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec not in self._opened:
            self._opened[spec] = Table(self.spark, self.path, spec)
        return self._opened[spec]

    def read_all(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Read the given tables into a dict keyed by table name."""
        return {spec.name: self[spec].read() for spec in specs}

    def obsolete_folders(self) -> list[str]:
        """List the superseded and uncommitted folders of all tables, for retention cleanup.

        Call this only while no job is writing, since an in-progress write looks like a failed one.
        """
        children = SharedPath(self.spark, self.path).children()
        table_paths = (child for child in children if (child / _SCHEMA_FILE).exists())
        return [
            folder
            for path in table_paths
            for folder in WriteLog(path).obsolete_folders()
        ]


def create_empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return a typed DataFrame that the optimizer knows is empty, so it can eliminate joins."""
    null_exprs = (
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in spec.fields
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
