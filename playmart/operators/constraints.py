"""Row-level constraints declared in table specs, none of which Parquet enforces."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_literal
from playmart.schemas.spec import RUN_TIME, Field, TableSpec


class Constraint(NamedTuple):
    """A named column constraint and the condition under which a row violates it."""

    name: str
    column: str | None
    broken: Column


def build_column_constraints(spec: TableSpec) -> list[Constraint]:
    """Build a table's row-level constraints: not-null checks, then maximum length checks."""
    not_null_checks = [
        Constraint("required", field.name, F.isnull(field.name))
        for field in spec.fields
        if field.required
    ]
    length_checks = [
        Constraint("max_length", field.name, F.length(field.name) > field.max_length)
        for field in spec.fields
        if field.max_length is not None
    ]
    return not_null_checks + length_checks


def with_first_violation(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Add ``reason`` and ``column_name`` for each row's first violation, or nulls if it is valid."""
    violation_index = F.when(constraints[0].broken, 0)
    for index, constraint in enumerate(constraints[1:], 1):
        violation_index = violation_index.when(constraint.broken, index)
    names = F.lit([constraint.name for constraint in constraints])
    columns = F.lit([constraint.column for constraint in constraints])
    # The single-element explode blocks predicate pushdown. Without it, a filter on the result would
    # be pushed below the projection that computes the checked columns, recomputing them per use.
    return (
        df.withColumn("_rule", F.explode(F.array(violation_index)))
        .withColumns(
            {"reason": F.get(names, "_rule"), "column_name": F.get(columns, "_rule")}
        )
        .drop("_rule")
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, run_at: datetime | None = None
) -> DataFrame:
    """Reorder and cast columns to match a table's schema, filling missing columns with defaults.

    A default never replaces an explicit null. A null in a required column fails the write.
    """
    input_cols = set(df.columns)
    if unknown_cols := input_cols - set(spec.columns):
        raise ValueError(f"{spec.name} has no column {', '.join(sorted(unknown_cols))}")

    def conform_column(field: Field) -> Column:
        value = (
            F.col(field.name)
            if field.name in input_cols
            else _default_value(field, run_at)
        )
        if field.required:
            null_error = F.raise_error(f"{spec.name}.{field.name} must not be null")
            value = F.coalesce(value, null_error)
        return value.cast(field.type).alias(field.name)

    return df.select(*map(conform_column, spec.fields))


def _default_value(field: Field, run_at: datetime | None) -> Column:
    if field.default is RUN_TIME:
        return F.localtimestamp() if run_at is None else timestamp_literal(run_at)
    return F.lit(field.default)
