"""Extract loading: declared schemas by column name, header repair, batches.

Extracts arrive as comma-separated files with a header (or as Parquet).
Columns are matched by name, case-insensitively, and cast to the declared
types; codes and values stay text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.schemas import EXTRACT_SCHEMAS
from cohortlake.sources.records import read_fields


class LoadError(RuntimeError):
    """A required extract is missing or empty."""


def dedupe_header(names: Sequence[str]) -> list[tuple[int, str]]:
    """(position, name) of the columns to keep from a raw header.

    Surrounding double quotes are stripped; of repeated names (compared
    without regard to case) the first is kept.
    """
    seen, keep = set(), []
    for i, raw in enumerate(names):
        name = raw.strip()
        if len(name) >= 2 and name.startswith('"') and name.endswith('"'):
            name = name[1:-1]
        key = name.lower()
        if key in seen:
            continue
        seen.add(key)
        keep.append((i, name))
    return keep


def read_header(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """The header line of a delimited file (the first line of the first file)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        return []
    return first[0][0].split(sep)


def read_delimited(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a delimited extract as text columns named by its repaired header.

    Data fields are taken by position, so repeated or quoted header names
    cannot shift columns. Line breaks inside quotes belong to their value.
    Missing last fields are NULL, surplus ones are left out.
    """
    keep = dedupe_header(read_header(spark, path, sep))
    rows = read_fields(spark, path, sep)
    return rows.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in keep])


def check_records(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """(row, reason, record) of every record of a delimited extract.

    row holds the declared columns of extract ``name``. A record is rejected
    whole, with its reason and its text as it stood, if it has more fields
    than the header, a value that is not of its column's type or a quote that
    is never closed. reason and record are NULL for all others.
    """
    header = read_header(spark, path, sep)
    places = {column.lower(): i for i, column in dedupe_header(header)}
    reason = (F.when(~F.col("complete"), "a quote is never closed")
              .when(F.size("fields") > len(header), f"more than {len(header)} fields"))
    columns = []
    for column in EXTRACT_SCHEMAS[name].fields:
        at = places.get(column.name.lower())
        text = F.lit(None).cast("string") if at is None else F.get("fields", F.lit(at))
        value = text if column.dataType == T.StringType() else text.try_cast(column.dataType)
        if value is not text:
            reason = reason.when(text.isNotNull() & value.isNull(), f"{column.name} is no {column.dataType.simpleString()}")
        columns.append(value.alias(column.name))
    checked = read_fields(spark, path, sep).select(F.struct(*columns).alias("row"), reason.alias("reason"), "record")
    return checked.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))


def conform_extract(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of extract ``name`` by name and cast them.

    Missing columns become NULL; text that does not parse as the declared
    type becomes NULL.
    """
    schema = EXTRACT_SCHEMAS[name]
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src}`")
        if df.schema[src].dataType == field.dataType:
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(c.cast("string").alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def merge_batches(batches: Sequence[Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """Union same-named tables of several batches by column name; duplicates stay.

    A column missing from one batch is NULL in its rows.
    """
    names = []
    for b in batches:
        for n in b:
            if n not in names:
                names.append(n)
    out = {}
    for n in names:
        frames = [b[n] for b in batches if n in b]
        out[n] = reduce(lambda a, c: a.unionByName(c, allowMissingColumns=True), frames)
    return out


def read_batches(spark: SparkSession, folders: Sequence[str], names: Sequence[str],
                 fmt: str = "csv") -> dict[str, DataFrame]:
    """Read same-named extracts from several batch folders and merge them.

    Each folder holds ``<name>.<fmt>`` files; a table missing from a batch
    is skipped for that batch. Rows of all batches are kept.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    batches = []
    for folder in folders:
        tables = {}
        for name in names:
            path = f"{folder.rstrip('/')}/{name}.{fmt}"
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            if not hpath.getFileSystem(conf).exists(hpath):
                continue
            tables[name] = read_delimited(spark, path) if fmt == "csv" else spark.read.parquet(path)
        batches.append(tables)
    return merge_batches(batches)
