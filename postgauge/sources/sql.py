"""Analyst SQL over the post, profile and score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def validate_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register the tables as temporary views and analyse ``sql`` without running it.

    ``spark.sql`` resolves names, types and functions eagerly and raises an
    ``AnalysisException`` (or a parse error) for a bad query, but runs nothing: the returned
    DataFrame executes only when an action is called on it.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Validate the query, then return it ready to run."""
    df = validate_sql(spark, sql, **tables)
    if not df.schema.fields:
        raise ValueError("the query returns no columns")
    return df
