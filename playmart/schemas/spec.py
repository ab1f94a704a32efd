"""Dataclasses for declaring table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass

# Sentinel field default that resolves to the timestamp of the run that writes the row.
RUN_TIME = object()


@dataclass(frozen=True)
class Field:
    """A column's name, Spark type and constraints.

    ``references`` names the table whose key a non-null value must match. ``max_length`` counts
    Unicode code points. ``default`` fills the column when a writer omits it.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    references: str | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and primary key.

    ``partition_by`` is a SQL expression that maps each row to a non-null integer partition value.
    Each partition is stored separately and can be read or rewritten independently.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)
