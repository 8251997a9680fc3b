"""Vocabulary loading: YYYYMMDD dates, text amounts and rejected rows.

Vocabulary files arrive tab-separated with dates as eight-digit text. Rows
with a date that is no real calendar date are set aside and counted instead
of aborting the load; amounts that are empty, not numeric or out of range
become NULL without rejecting the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.dates import is_valid_yyyymmdd, parse_yyyymmdd
from cohortlake.functions.values import parse_decimal
from cohortlake.schemas import RAW_VOCABULARY_SCHEMAS, VOCABULARY_DATE_COLUMNS


def read_vocabulary_text(spark: SparkSession, path: str, name: str, sep: str = "\t") -> DataFrame:
    """Read one delivered vocabulary file as text columns, matched by header name.

    Quoting is off: a leading double quote is part of a name, not the start
    of a quoted field that would swallow the following columns. Short rows
    are padded with NULL.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", "\u0000")
           .option("mode", "PERMISSIVE").csv(path))
    wanted = RAW_VOCABULARY_SCHEMAS[name]
    cols = []
    lower = {c.lower(): c for c in raw.columns}
    for field in wanted.fields:
        src = lower.get(field.name.lower())
        value = F.col(f"`{src}`") if src else F.lit(None)
        if field.dataType.simpleString() == "string":
            cols.append(value.cast("string").alias(field.name))
        else:
            cols.append(value.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def date_checks(name: str) -> F.Column:
    """True when every date column of the table holds a valid date."""
    cols = VOCABULARY_DATE_COLUMNS[name]
    return reduce(lambda a, b: a & b, [is_valid_yyyymmdd(c) for c in cols], F.lit(True))


def conform_vocabulary(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected) rows of one vocabulary table.

    ``loaded`` keeps the column order with date columns parsed to dates and
    (for drug_strength) ``amount_value`` as decimal(38,10). ``rejected``
    holds the raw rows whose dates do not parse.
    """
    ok = date_checks(name)
    loaded = df.where(ok)
    cols = []
    for c in df.columns:
        if c in VOCABULARY_DATE_COLUMNS[name]:
            cols.append(parse_yyyymmdd(c).alias(c))
        elif name == "drug_strength" and c == "amount_value":
            cols.append(parse_decimal(c).alias(c))
        else:
            cols.append(F.col(c))
    return loaded.select(*cols), df.where(~ok)


def append_concepts(concept: DataFrame, extra: DataFrame) -> DataFrame:
    """Append separately delivered concepts whose name is neither NULL nor empty.

    No deduplication: a delivered concept already present appears twice.
    """
    usable = extra.where(F.col("concept_name").isNotNull() & (F.col("concept_name") != ""))
    return concept.unionByName(usable.select(*concept.columns))


def read_vocabulary_folder(spark: SparkSession, folder: str, sep: str = "\t",
                           names=tuple(RAW_VOCABULARY_SCHEMAS)) -> dict[str, DataFrame]:
    """Read the delivered vocabulary files ``<folder>/<NAME>.csv`` that exist.

    File names are matched in upper case first (as delivered), then lower
    case; missing files are skipped.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = {}
    for name in names:
        for candidate in (name.upper(), name):
            path = f"{folder.rstrip('/')}/{candidate}.csv"
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            if hpath.getFileSystem(conf).exists(hpath):
                out[name] = read_vocabulary_text(spark, path, name, sep)
                break
    return out
