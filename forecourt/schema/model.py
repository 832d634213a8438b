"""Dataclasses for declaring table schemas and integrity constraints."""

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType

CASCADE = "cascade"
RESTRICT = "restrict"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Nulls pass every constraint except ``required``.

    ``required_where`` is a SQL predicate that limits ``required`` to some rows of a multi-entity
    table, ``pattern`` must match the whole value, and ``sign`` is a comparison such as ``>= 0``.
    """

    name: str
    type: DataType
    description: str
    required: bool = True
    required_where: str | None = None
    max_length: int | None = None
    pattern: str | None = None
    labels: tuple[str, ...] = ()
    non_blank: bool = False
    sign: str | None = None
    defaults_to_now: bool = False


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint. ``kind`` selects one entity type in a multi-entity parent table."""

    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str
    kind: str | None = None


@dataclass(frozen=True)
class UniqueKey:
    """A column that must be unique across ids, scoped by the ``within`` columns."""

    column: str
    within: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.within, self.column]


@dataclass(frozen=True)
class Table:
    """A table schema and its keys. ``repeats`` means that extracts may contain duplicate rows."""

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    unique_keys: tuple[UniqueKey, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    generated_id: bool = False
    repeats: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def id_column(self) -> str:
        return self.fields[0].name

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
