"""Backward-compatible schema evolution that preserves all stored values.

Adding a nullable column, making a required column nullable and widening a numeric type are safe.
Narrowing a type, making a column required, dropping and renaming need a manual migration and are
rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructField, StructType

from tremorlake.errors import UnsafeSchemaChangeError
from tremorlake.schema import WIDER_TYPES, drifting_fields
from tremorlake.tables.dated import DatePartitionedTable


def _validate_type_change(
    name: str, source_type: DataType, target_type: DataType
) -> None:
    type_names = (source_type.simpleString(), target_type.simpleString())
    if source_type != target_type and type_names[1] not in WIDER_TYPES.get(
        type_names[0], ()
    ):
        raise UnsafeSchemaChangeError(
            f"cannot change {name} from {' to '.join(type_names)} without loss"
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df`` by name, allowing only widening casts."""
    for field in schema:
        _validate_type_change(
            field.name, df.schema[field.name].dataType, field.dataType
        )
    return df.to(schema.toNullable())


def validate_schema_change(
    current_schema: StructType, target_schema: StructType
) -> list[str]:
    """Return the widened columns, or raise ``UnsafeSchemaChangeError`` if the change is unsafe."""
    missing_columns = [
        name for name in current_schema.names if name not in target_schema.names
    ]
    if missing_columns:
        raise UnsafeSchemaChangeError(
            f"cannot drop or rename {', '.join(missing_columns)}"
        )
    if target_schema.names[: len(current_schema)] != current_schema.names:
        raise UnsafeSchemaChangeError(
            "existing columns must keep their order; add new ones at the end"
        )
    if len({name.lower() for name in target_schema.names}) < len(target_schema):
        raise UnsafeSchemaChangeError("a column name occurs twice")
    for field in target_schema.fields[len(current_schema) :]:
        if not field.nullable:
            raise UnsafeSchemaChangeError(
                f"stored rows have no value for the required {field.name}"
            )

    widened_columns = []
    for old_field, new_field in zip(current_schema, target_schema):
        if old_field.nullable and not new_field.nullable:
            raise UnsafeSchemaChangeError(f"cannot make {old_field.name} required")
        _validate_type_change(old_field.name, old_field.dataType, new_field.dataType)
        if old_field.dataType != new_field.dataType:
            widened_columns.append(old_field.name)
    return widened_columns


def evolve_schema(table: DatePartitionedTable, target_schema: StructType) -> None:
    """Apply a new schema, or raise and leave the table unchanged if the change is unsafe.

    Only type widening requires a rewrite, because Parquet cannot read stored integers as doubles.
    """
    table.recover()
    current_schema = table.schema
    widened_columns = validate_schema_change(current_schema, target_schema)
    table.create_if_missing()
    if not widened_columns:
        table.set_schema(target_schema)
        return

    df = table.read()
    for name in widened_columns:
        round_tripped = (
            col(name)
            .cast(target_schema[name].dataType)
            .try_cast(current_schema[name].dataType)
        )
        if not df.filter(~round_tripped.eqNullSafe(col(name))).isEmpty():
            raise UnsafeSchemaChangeError(
                f"some values of {name} have no exact form in the wider type"
            )
    table.rewrite_dates(
        table.dates(), conform_to_schema(df, target_schema), target_schema
    )


def add_columns(table: DatePartitionedTable, *fields: StructField) -> None:
    """Append nullable columns without rewriting data. They are null for existing rows."""
    table.recover()
    evolve_schema(table, StructType([*table.schema, *fields]))


def widen_column(table: DatePartitionedTable, name: str, data_type: DataType) -> None:
    """Change a column to a wider numeric type, preserving its values."""
    table.recover()
    schema = table.schema
    widened_field = StructField(
        name, data_type, schema[name].nullable, schema[name].metadata
    )
    evolve_schema(
        table,
        StructType(
            [widened_field if field.name == name else field for field in schema]
        ),
    )


def widen_columns_for_batch(table: DatePartitionedTable, batch_df: DataFrame) -> None:
    """Widen any added columns that have a wider type in the incoming batch."""
    for field in drifting_fields(table.schema):
        incoming_type = batch_df.schema[field.name].dataType
        if incoming_type.simpleString() in WIDER_TYPES[field.dataType.simpleString()]:
            widen_column(table, field.name, incoming_type)
