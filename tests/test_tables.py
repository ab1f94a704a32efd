import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from playmart.schemas.spec import RUN_TIME, Field, TableSpec
from playmart.sources.scratch import materialized, new_scratch_path
from playmart.sources.tables import TableFolder
from tests.helpers import rows

NUMBERS = TableSpec("numbers", (Field("id", "bigint"),), key=("id",))
PARTITIONED_NUMBERS = TableSpec("by_tens", NUMBERS.fields, partition_by="id div 10")
NOTES = TableSpec(
    "notes",
    (
        Field("id", "string"),
        Field("text", "string"),
        Field("written_at", "timestamp_ntz", required=True, default=RUN_TIME),
        Field("open", "boolean", required=True, default=True),
    ),
)


def ids(table, partitions=None):
    return [row[0] for row in rows(table.read(partitions))]


def reopen_tables(tables):
    return TableFolder(tables.spark, tables.path)


def snapshot_files(tables):
    return {
        file: file.read_bytes()
        for file in Path(tables.path).rglob("*")
        if file.is_file()
    }


def test_open_creates_missing_table_and_preserves_existing_table(spark, tables):
    assert tables[NUMBERS].read().dtypes == [("id", "bigint")]
    assert ids(tables[NUMBERS]) == []
    tables[NUMBERS].append(spark.range(2))
    assert ids(reopen_tables(tables)[NUMBERS]) == [0, 1]
    with pytest.raises(ValueError, match="other columns"):
        reopen_tables(tables)[TableSpec("numbers", (Field("id", "string"),))]


def test_append_resolves_columns_by_name_casts_and_fills_defaults(spark, tables):
    run_at = datetime(2024, 3, 10, 2, 30)
    assert tables[NOTES].append(spark.sql("SELECT 7 AS id"), run_at) == 1
    tables[NOTES].append(
        spark.sql("SELECT false AS open, 'x' AS text, 8 AS id"), run_at
    )
    assert rows(tables[NOTES].read()) == [
        ("7", None, run_at, True),
        ("8", "x", run_at, False),
    ]


def test_append_rejects_unknown_columns_and_explicit_nulls_in_required_columns(
    spark, tables
):
    with pytest.raises(Exception, match="notes.open must not be null"):
        tables[NOTES].append(
            spark.range(9).withColumn("open", F.when(F.col("id") < 8, True))
        )
    with pytest.raises(ValueError, match="no column txet"):
        tables[NOTES].append(spark.sql("SELECT 'x' AS txet"))
    assert tables[NOTES].read().isEmpty()


def test_replace_accepts_rows_derived_from_same_table(spark, tables):
    table = tables[NUMBERS]
    table.append(spark.range(3))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert ids(table) == [0, 10, 11, 12]
    assert original_df.count() == 3


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, tables):
    table = tables[PARTITIONED_NUMBERS]
    table.append(spark.createDataFrame([(1,), (11,), (21,)], "id long"))
    table.replace_partitions(spark.range(12, 14), [1, 2])
    table.append(spark.range(22, 23))
    assert ids(reopen_tables(tables)[PARTITIONED_NUMBERS]) == [1, 12, 13, 22]
    assert ids(table, [0, 2]) == [1, 22]
    table.replace_partitions(spark.range(0), [0])
    with pytest.raises(ValueError, match="other partitions"):
        table.replace_partitions(spark.range(12, 32), [1])
    assert ids(table) == [12, 13, 22]


def test_uncommitted_write_is_ignored(spark, tables):
    table = tables[NUMBERS]
    table.append(spark.range(1))
    uncommitted_path = f"{table.path}/00000002-replace"
    spark.range(5, 9).write.parquet(uncommitted_path)
    reopen_tables(tables)[NUMBERS].append(spark.range(1, 2))
    assert ids(table) == [0, 1]
    assert tables.obsolete_folders() == [uncommitted_path]


def test_truncate_deletes_only_files_from_current_run(spark, tables):
    tables[NUMBERS].append(spark.range(3))
    files_before = snapshot_files(tables)
    table = reopen_tables(tables)[NUMBERS]
    table.replace(spark.range(5))
    table.truncate()
    assert ids(table) == []
    assert table.read().columns == ["id"]
    assert snapshot_files(tables).items() >= files_before.items()
    assert not [
        file
        for file in snapshot_files(tables).keys() - files_before.keys()
        if file.suffix == ".parquet"
    ]


def test_table_can_be_split_at_tagged_write(spark, tables):
    table = tables[NUMBERS]
    table.append(spark.range(1), tag="batch-1")
    table.append(spark.range(1, 3), tag="batch-2")
    assert reopen_tables(tables)[NUMBERS].tags() == ["batch-1", "batch-2"]
    assert list(map(rows, table.split_at("batch-1"))) == [[(0,)], [(1,), (2,)]]
    table.compact()
    assert table.split_at("batch-1") is None
    assert list(map(rows, table.split_at("batch-2"))) == [[(0,), (1,), (2,)], []]


@pytest.mark.parametrize("partition_by", [None, "id div 10"])
def test_upsert_writes_only_changed_data(spark, tables, partition_by):
    fields = (Field("id", "bigint"), Field("text", "string"), Field("seen", "int"))
    table = tables[TableSpec("texts", fields, ("id",), partition_by)]

    def upsert(*records):
        return table.upsert(
            spark.createDataFrame(records, table.spec.ddl), ignoring=["seen"]
        )

    assert upsert((1, None, 1), (11, "b", 1)) == 2
    files_before = snapshot_files(tables)
    assert upsert((1, None, 2)) == 0 and snapshot_files(tables) == files_before
    assert upsert((2, "c", 3)) == 1 and tables.obsolete_folders() == []
    unchanged_files = table.read([0]).inputFiles()
    assert upsert((11, None, 4), (12, "d", 4)) == 1
    assert rows(table.read()) == [
        (1, None, 1),
        (2, "c", 3),
        (11, None, 4),
        (12, "d", 4),
    ]
    assert table.read([0]).inputFiles() == unchanged_files


def test_intermediate_results_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    with materialized(spark.range(3)) as materialized_df:
        file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir)
        assert materialized_df.count() == 3
    assert not file.parent.exists()
