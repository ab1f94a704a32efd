"""Data quality checks that apply the staging rules to entire feeds with a ``loaded_at`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import build_column_constraints
from playmart.operators.ranking import filter_not_null
from playmart.schemas.spec import TableSpec


def broken_keys(rows: DataFrame, feed: TableSpec) -> DataFrame:
    """Return null or duplicate primary keys per load, with total and distinct row counts."""
    (key,) = feed.key
    variant_counts = rows.groupBy("loaded_at", *feed.columns).count()
    return (
        variant_counts.groupBy("loaded_at", key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.isnull(key) | (F.col("row_count") > 1))
        .select(
            "loaded_at",
            F.col(key).cast("string").alias("key_value"),
            "row_count",
            "variants",
        )
    )


def find_early_references(
    rows: DataFrame, column: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return foreign key values in ``column`` whose parent row is missing or was loaded later."""
    reference_counts = (
        filter_not_null(rows, column)
        .groupBy(F.col(column).alias("value"), "loaded_at")
        .count()
    )
    parent_first_loads = parent_df.groupBy(F.col(parent_key).alias("value")).agg(
        F.min("loaded_at").alias("parent_loaded_at")
    )
    return (
        reference_counts.join(parent_first_loads, "value", "left")
        .filter("parent_loaded_at IS NULL OR parent_loaded_at > loaded_at")
        .groupBy("value", "parent_loaded_at")
        .agg(F.sum("count").alias("orphan_rows"))
        .selectExpr("string(value) AS missing_value", "orphan_rows", "parent_loaded_at")
    )


def broken_column_rules(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the violations of each not-null and max-length constraint in a single pass."""
    violation_counts = (
        F.struct(
            F.lit(constraint.column).alias("column_name"),
            F.lit(constraint.name).alias("rule"),
            F.count_if(constraint.broken).alias("violations"),
        )
        for constraint in build_column_constraints(spec)
    )
    return rows.agg(F.array(*violation_counts).alias("findings")).select(
        F.inline("findings")
    )
