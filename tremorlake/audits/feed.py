"""Audit saved feed pages for pagination gaps and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from tremorlake.functions.measures import is_whole
from tremorlake.schema import CAPTURED_PROPERTIES
from tremorlake.scratch import save
from tremorlake.sources.pages import decode_pages

_ID_SCHEMA = StructType().add("id", StringType())
_VARIANT_PROPERTIES_SCHEMA = StructType().add(
    "properties", MapType(StringType(), VariantType())
)


def audit_paging(pages: DataFrame) -> DataFrame:
    """Count missing pages and ids duplicated across pages for each fetch.

    Only the latest parseable page at each offset is used. A page is expected at offset 1 and after
    every full page. A duplicate id means that the feed's results shifted between requests.
    """
    attempt = struct(
        "fetched_at", "page_id", "page_limit", col("features.id").alias("ids")
    )
    latest_pages = save(
        decode_pages(pages, _ID_SCHEMA)
        .groupBy("fetch_id", "page_offset")
        .agg(F.max(when(isnotnull("features"), attempt)).alias("kept"))
        .select("fetch_id", "page_offset", "kept.page_limit", "kept.ids")
        .withColumn("entries", array_size("ids"))
    ).frame

    next_offset = when(
        col("entries") >= col("page_limit"), col("page_offset") + col("page_limit")
    )
    missing_pages = (
        latest_pages.select("fetch_id", explode(array(lit(1), next_offset)))
        .dropna()
        .distinct()
        .subtract(
            latest_pages.filter(isnotnull("entries")).select("fetch_id", "page_offset")
        )
        .select("fetch_id", lit(True).alias("is_missing"))
    )
    duplicate_flags = (
        latest_pages.select("fetch_id", explode(array_distinct("ids")).alias("id"))
        .groupBy("fetch_id", "id")
        .agg((count("id") > 1).alias("is_repeated"))
        .drop("id")
    )
    findings = (
        latest_pages.select("fetch_id", "entries")
        .unionByName(missing_pages, allowMissingColumns=True)
        .unionByName(duplicate_flags, allowMissingColumns=True)
    )
    return findings.groupBy("fetch_id").agg(
        count("entries").alias("pages"),
        coalesce(F.sum("entries"), lit(0)).alias("features"),
        count_if("is_repeated").alias("repeated_ids"),
        count_if("is_missing").alias("missing_pages"),
        (count_if("is_missing") == 0).alias("complete"),
    )


def profile_properties(pages: DataFrame) -> DataFrame:
    """Count occurrences of each feature property by JSON type, with first and last seen times.

    ``captured`` indicates whether the standard raw table stores the property.
    """
    property_values = (
        decode_pages(pages.select("fetched_at", "body"), _VARIANT_PROPERTIES_SCHEMA)
        .select("fetched_at", explode("features.properties").alias("properties"))
        .select("fetched_at", explode("properties").alias("property", "value"))
        .withColumn("text", to_json("value"))
    )
    return property_values.groupBy(
        "property", _infer_json_type(col("text")).alias("kind")
    ).agg(
        count("*").alias("occurrences"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        col("property").isin(CAPTURED_PROPERTIES.names).alias("captured"),
    )


def _infer_json_type(text: Column) -> Column:
    """Infer the type of a JSON value from its Spark-serialized text."""
    first_char = substring(text, 1, 1)
    # Check plain decimals as strings, since casting to double could lose precision.
    is_integer = when(text.contains("E"), is_whole(text.try_cast("double"))).otherwise(
        ~text.contains(".") | text.endswith(".0")
    )
    return (
        when(text.isNull() | (first_char == "n"), "null")
        .when(first_char == '"', "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .when(is_integer, "integer")
        .otherwise("fraction")
    )
