"""Readers for the crawl tables, with schema checks before any row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with the declared type. Extra stored columns are allowed."""
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, declared: T.StructType,
                 name: str) -> DataFrame:
    """Read a Parquet table, check it against ``declared`` and project the
    declared columns. The check uses file footers only, so it runs before any
    row is used."""
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*declared.names)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the crawl tables (``markets``, ``crawl_runs``,
    ``search_pages``, ``fetch_log``, ``site_responses``) from ``data_dir``."""
    return read_checked(spark, table_path(data_dir, name), schemas.TABLES[name], name)


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets")


def read_crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_runs")


def read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def read_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log")


def read_site_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_responses")
