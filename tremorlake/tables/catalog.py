"""Register tables in the session catalog so they can be queried by name instead of by path.

The tables are external and discover their date partitions by listing their folder, so loads do not
need to register partitions. As with any Parquet table, a session that has already read one must run
``REFRESH TABLE`` to see later loads by other sessions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from tremorlake.session import clone_session

# Table properties that record the folder and schema a table was registered with.
_FOLDER_PROPERTY = "tremorlake.folder"
_COLUMNS_PROPERTY = "tremorlake.columns"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(name)} LOCATION {_quote_literal(location)}"
    )


def get_registered_folder(spark: SparkSession, name: str) -> str | None:
    """Return the folder that ``register_table`` recorded for ``name``, or None if unregistered."""
    return _get_table_properties(spark, name).get(_FOLDER_PROPERTY)


def register_table(
    spark: SparkSession,
    name: str,
    folder: str,
    schema: StructType,
    *,
    partition: str,
    description: str,
    repoint: bool = False,
) -> None:
    """Create or refresh an external table over ``folder`` with ``schema``. No data is modified.

    A table registered for a different folder is replaced only if ``repoint`` is set. A table that
    was not registered by this function is never replaced.
    """
    properties = _get_table_properties(spark, name)
    if (
        properties.get(_FOLDER_PROPERTY) != folder
        or properties.get(_COLUMNS_PROPERTY) != schema.simpleString()
    ):
        if spark.catalog.tableExists(name):
            if _FOLDER_PROPERTY not in properties or not (
                repoint or properties[_FOLDER_PROPERTY] == folder
            ):
                raise FileExistsError(
                    f"{name} already names another table than {folder}"
                )
            spark.sql(f"DROP TABLE {_quote_qualified_name(name)}")
        columns_ddl = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()} "
            f"COMMENT {_quote_literal(field.metadata.get('comment', ''))}"
            for field in schema
        )
        clone_session(spark, {"spark.sql.hive.manageFilesourcePartitions": False}).sql(
            f"""CREATE TABLE {_quote_qualified_name(name)} ({columns_ddl}) USING parquet
            PARTITIONED BY ({partition}) LOCATION {_quote_literal(folder)} COMMENT {_quote_literal(description)}
            TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_quote_literal(folder)},
                '{_COLUMNS_PROPERTY}' = {_quote_literal(schema.simpleString())})"""
        )
    spark.catalog.refreshTable(name)


def build_data_dictionary(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return each column's type, partition flag, counts and descriptions, in one scan per table."""

    def describe_columns(name: str) -> DataFrame:
        table_description = lit(spark.catalog.getTable(name).description).cast("string")
        column_entries = [
            struct(
                lit(name).alias("table_name"),
                lit(column.name).alias("column_name"),
                lit(column.dataType).alias("data_type"),
                lit(column.isPartition).alias("is_partition"),
                count("*").alias("row_count"),
                count(_quote_identifier(column.name)).alias("non_null_count"),
                table_description.alias("table_description"),
                lit(column.description).cast("string").alias("column_description"),
            )
            for column in spark.catalog.listColumns(name)
        ]
        return (
            spark.table(name)
            .agg(array(*column_entries).alias("rows"))
            .select(inline("rows"))
        )

    return reduce(DataFrame.union, map(describe_columns, table_names))


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {_quote_qualified_name(name)}").collect()
    )
