"""SQL expressions for accessing nested structs and arrays with arbitrary field names."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, StructType


class ScalarField(NamedTuple):
    """A leaf field of a schema, with a SQL predicate that tests it for a non-null value."""

    path: str
    data_type: DataType
    is_filled: str


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def scalar_fields(schema: StructType) -> list[ScalarField]:
    """Return all leaf fields, with paths like ``salaire.libelle`` or ``permis[].libelle``."""
    return [
        leaf
        for f in schema
        for leaf in _iter_leaf_fields(f.dataType, f.name, quoted(f.name))
    ]


def _iter_leaf_fields(
    data_type: DataType, path: str, expr: str
) -> Iterator[ScalarField]:
    if isinstance(data_type, StructType):
        for f in data_type:
            yield from _iter_leaf_fields(
                f.dataType, f"{path}.{f.name}", f"{expr}.{quoted(f.name)}"
            )
    elif isinstance(data_type, ArrayType):
        for leaf in _iter_leaf_fields(data_type.elementType, f"{path}[]", "item"):
            yield leaf._replace(is_filled=f"exists({expr}, item -> {leaf.is_filled})")
    else:
        yield ScalarField(path, data_type, f"{expr} IS NOT NULL")
