"""Writers for model tables and result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces, ``append`` adds rows."""
    df.write.mode(mode).parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the written table, so callers see exactly what was stored."""
    write_table(df, path, mode)
    return df.sparkSession.read.parquet(path)


def write_results_csv(df: DataFrame, path: str) -> None:
    """Comma-separated result with a header, NULL written as ``NA``.

    The header is written even when the result is empty, and the column set
    is always the full schema.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "NA")
     .option("emptyValue", "").csv(path))


def read_results_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.option("header", True).option("nullValue", "NA").schema(schema).csv(path))
