"""Tables written to the shared work folder and read back.

Staging cuts a plan where several later steps read the same rows. The files
lie below the session's checkpoint folder, so they outlive any executor, and
their size is known to the planner, which broadcasts small ones by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlake.session import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> list[str]:
    """Columns of ``df`` other than ``names``, compared as Spark compares them."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]
