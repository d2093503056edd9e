"""Table definitions: column types, keys and constraints.

Parquet enforces none of these, so the operators read them from a ``TableSpec`` and validate them
with Spark before anything is published.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ForeignKey:
    """A reference to a parent column. Deleting a referenced row is restricted unless ``cascade`` is set."""

    table: str
    column: str
    cascade: bool = False


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and constraints. Nulls satisfy every constraint except ``required``."""

    name: str
    data_type: str = "string"
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] | None = None
    default: object = None
    serial: bool = False
    parent: ForeignKey | None = None


@dataclass(frozen=True)
class TableSpec:
    """A named table with its fields in column order."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()

    @classmethod
    def like(
        cls, name: str, schema: StructType, unique: Collection[str] = ()
    ) -> TableSpec:
        """Create a spec from the column names and types of an existing schema."""
        return cls(
            name,
            tuple(
                Field(f.name, f.dataType.simpleString(), unique=f.name in unique)
                for f in schema
            ),
        )

    @classmethod
    def from_json(cls, data: dict) -> TableSpec:
        """Deserialize a spec from its ``dataclasses.asdict`` output after a JSON round trip."""

        def parse_field(
            allowed: list[str] | None, parent: dict | None, **kwargs
        ) -> Field:
            return Field(
                allowed=allowed and tuple(allowed),
                parent=parent and ForeignKey(**parent),
                **kwargs,
            )

        return cls(
            data["name"],
            tuple(parse_field(**attrs) for attrs in data["fields"]),
            tuple(data["primary_key"]),
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The primary key, if there is one, and each unique column."""
        keys = dict.fromkeys(
            [
                self.primary_key,
                *((field.name,) for field in self.fields if field.unique),
            ]
        )
        return list(filter(None, keys))

    @property
    def length_limits(self) -> dict[str, int]:
        return {
            field.name: field.max_length
            for field in self.fields
            if field.max_length is not None
        }

    @property
    def foreign_keys(self) -> dict[str, ForeignKey]:
        return {field.name: field.parent for field in self.fields if field.parent}

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def only(self, *names: str) -> TableSpec:
        """Return a spec with only the named columns, in the given order."""
        return TableSpec(self.name, tuple(map(self.field, names)))
