"""Schema evolution rules for batches that introduce new fields or different types."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_NUMERIC_TYPES = (LongType(), DoubleType())
_JSON_SCALAR_TYPES = (*_NUMERIC_TYPES, BooleanType(), StringType())


class SchemaConflictError(ValueError):
    """Raised when a field's incoming type is incompatible with its stored type."""

    def __init__(self, path: str, stored: DataType, incoming: DataType):
        super().__init__(
            f"{path} is stored as {stored.simpleString()} but arrives as {incoming.simpleString()}"
        )


def merge_types(
    left: DataType,
    right: DataType,
    resolve_conflict: Callable[[str, DataType, DataType], DataType],
    path: str = "",
) -> DataType:
    """Recursively merge two types, putting the fields of ``left`` first and making all nullable.

    On a mismatch, ``resolve_conflict`` gets the path and both types, and returns a type or raises.
    """
    if isinstance(left, StructType) and isinstance(right, StructType):
        left_types, right_types = (
            {f.name: f.dataType for f in schema} for schema in (left, right)
        )
        fields = []
        for name in left_types | right_types:
            field_type = left_types.get(name, right_types.get(name))
            field_path = f"{path}.{name}" if path else name
            fields.append(
                StructField(
                    name,
                    merge_types(
                        field_type,
                        right_types.get(name, field_type),
                        resolve_conflict,
                        field_path,
                    ),
                )
            )
        return StructType(fields)
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(
            merge_types(
                left.elementType, right.elementType, resolve_conflict, f"{path}[]"
            )
        )
    return left if left == right else resolve_conflict(path, left, right)


def _raise_schema_conflict(path: str, stored: DataType, incoming: DataType) -> DataType:
    raise SchemaConflictError(path, stored, incoming)


def _widen_type(path: str, stored: DataType, incoming: DataType) -> DataType:
    if stored in _NUMERIC_TYPES and incoming in _NUMERIC_TYPES:
        return DoubleType()
    if stored in _JSON_SCALAR_TYPES and incoming in _JSON_SCALAR_TYPES:
        return StringType()
    raise SchemaConflictError(path, stored, incoming)


def extend_schema(declared: StructType, incoming: StructType) -> StructType:
    """Add new fields from ``incoming``, raising if a declared field has a different type."""
    return merge_types(declared, incoming, _raise_schema_conflict)


def widen(stored: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, widening mixed numeric types to double and other mixed scalars to string."""
    return merge_types(stored, incoming, _widen_type)


def overlay_schema(schema: StructType, overrides: StructType) -> StructType:
    """Merge two schemas, using the type from ``overrides`` on conflict."""
    return merge_types(
        schema, overrides, lambda _path, _base_type, override_type: override_type
    )
