"""Population selection: qualifying pools, seeded samples, subsets and guards.

All selections are semi joins or filters over patient keys; the sample is a
seeded hash ranking planned as a distributed top-k, so no patient list ever
passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import as_date, completed_years
from cohortlake.functions.joins import bounded_broadcast

# Patient key column per extract; other tables have none and pass through.
PATIENT_KEYS = {"patients": "Id", "encounters": "PATIENT", "conditions": "PATIENT",
                "medications": "PATIENT", "procedures": "PATIENT", "observations": "PATIENT",
                "devices": "PATIENT", "immunizations": "PATIENT", "allergies": "PATIENT",
                "careplans": "PATIENT", "supplies": "PATIENT", "imaging_studies": "PATIENT",
                "outside_results": "PATIENT", "claims": "PATIENTID", "claims_transactions": "PATIENTID"}


class PopulationError(RuntimeError):
    """The qualifying pool cannot supply the requested sample."""


def qualifying_patients(conditions: DataFrame, code: str) -> DataFrame:
    """Distinct PATIENT values with a condition row of exactly ``code``."""
    return (conditions.where(F.col("CODE") == code)
            .select(F.col("PATIENT").alias("patient")).distinct())


def count_qualifying(conditions: DataFrame, code: str, n: int) -> DataFrame:
    """(n_qualifying, enough): pool size and whether it covers ``n``."""
    pool = qualifying_patients(conditions, code)
    return pool.agg(F.count("*").cast("long").alias("n_qualifying")) \
        .withColumn("enough", F.col("n_qualifying") >= F.lit(n))


def sample_patients(pool: DataFrame, n: int, seed: int, key: str = "patient") -> DataFrame:
    """Exactly ``n`` pool members, uniform without replacement, fixed by ``seed``.

    Each member gets a pseudo-random rank from a hash of the seed and its key;
    the ``n`` smallest ranks form the sample. Equal hashes tie-break on the
    key, so the set does not depend on partitioning. Spark plans the
    order-and-limit as a per-partition top-k merged in one small step.
    """
    rank = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key)), 256)
    return (pool.select(key).distinct()
            .orderBy(rank, F.col(key)).limit(n))


def checked_sample(pool: DataFrame, n: int, seed: int, key: str = "patient") -> DataFrame:
    """``sample_patients`` that fails when the pool has fewer than ``n`` members."""
    size = pool.select(key).distinct().count()
    if size < n:
        raise PopulationError(f"only {size} qualifying patients for a sample of {n}")
    return sample_patients(pool, n, seed, key)


def subset_tables(tables: Mapping[str, DataFrame], ids: DataFrame, key: str = "patient",
                  patient_keys: Mapping[str, str] = PATIENT_KEYS) -> dict[str, DataFrame]:
    """Keep each table's rows whose patient key is in ``ids``; keyless tables pass.

    A small id set (a sample) is joined as a broadcast semi join; a large
    one falls back to a shuffled semi join.
    """
    ids_b = bounded_broadcast(ids.select(F.col(key).alias("_sample_key")).distinct())
    out = {}
    for name, df in tables.items():
        col = patient_keys.get(name)
        if col is None:
            out[name] = df
        else:
            out[name] = df.join(ids_b, df[col] == ids_b["_sample_key"], "left_semi")
    return out


def filter_age(patients: DataFrame, lo: int, hi: int, as_of: dt.date | str) -> DataFrame:
    """Distinct patients (Id, age) with ``lo <= age <= hi`` in completed years."""
    age = completed_years("BIRTHDATE", as_date(as_of))
    return (patients.select("Id", "BIRTHDATE").dropDuplicates(["Id"])
            .where(F.col("BIRTHDATE").isNotNull())
            .select("Id", age.alias("age"))
            .where(F.col("age").between(lo, hi)))


def keep_ever_diagnosed(patients: DataFrame, conditions: DataFrame,
                        codes: Sequence[str]) -> DataFrame:
    """Distinct patient Ids with any condition row of ``codes``, any dates."""
    hits = conditions.where(F.col("CODE").isin(list(codes))).select(F.col("PATIENT").alias("_p"))
    ids = patients.select("Id").distinct()
    return ids.join(hits, ids["Id"] == hits["_p"], "left_semi")


def keep_active_condition(patients: DataFrame, conditions: DataFrame, codes: Sequence[str],
                          as_of: dt.date | str) -> DataFrame:
    """Distinct patient Ids with a condition of ``codes`` active on ``as_of``.

    Active: started on or before ``as_of`` and not stopped by then.
    """
    d = as_date(as_of)
    hits = conditions.where(F.col("CODE").isin(list(codes)) & (F.col("START") <= d)
                            & (F.col("STOP").isNull() | (F.col("STOP") > d)))
    ids = patients.select("Id").distinct()
    return ids.join(hits.select(F.col("PATIENT").alias("_p")), ids["Id"] == F.col("_p"), "left_semi")


def attribute_table(patients: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long (patient, attribute, value) table of selected patient columns."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return patients.selectExpr("Id AS patient",
                               f"stack({len(columns)}, {pairs}) AS (attribute, value)")


def keep_by_attribute(attributes: DataFrame, name: str, op: str,
                      value: str | bool | None = None) -> DataFrame:
    """Distinct patients whose attribute ``name`` passes the guard.

    ``op`` is ``'is not nil'`` (value present) or ``'=='`` (equal to
    ``value``; booleans compare as ``true``/``false`` text).
    """
    rows = attributes.where(F.col("attribute") == name)
    if op == "is not nil":
        rows = rows.where(F.col("value").isNotNull())
    elif op == "==":
        wanted = str(value).lower() if isinstance(value, bool) else value
        rows = rows.where(F.col("value") == F.lit(wanted))
    else:
        raise ValueError(f"unknown guard operator {op!r}")
    return rows.select(F.col("patient").alias("Id")).distinct()


def attrition(patients: DataFrame, conditions: DataFrame, disease_codes: DataFrame | None,
              code: str, lo: int, hi: int, as_of: dt.date | str) -> DataFrame:
    """Patients left after each selection step: all, age, diagnosed, exact code.

    ``disease_codes`` (column ``code``) holds the codes under the disease
    concept; the disease code itself always counts as a diagnosis.
    """
    spark = patients.sparkSession
    ids = patients.select("Id").distinct()
    aged = filter_age(patients, lo, hi, as_of).select("Id")
    codes = spark.createDataFrame([(code,)], "code string")
    if disease_codes is not None:
        codes = codes.unionByName(disease_codes.select("code")).distinct()
    cond = conditions.select(F.col("PATIENT").alias("_p"), "CODE")
    codes = bounded_broadcast(codes)
    diag_hits = cond.join(codes, cond["CODE"] == codes["code"], "left_semi")
    diagnosed = aged.join(diag_hits, aged["Id"] == diag_hits["_p"], "left_semi")
    exact_hits = cond.where(F.col("CODE") == code)
    exact = diagnosed.join(exact_hits, diagnosed["Id"] == exact_hits["_p"], "left_semi")
    steps = [(1, "all", ids), (2, "age", aged), (3, "diagnosed", diagnosed), (4, "exact_code", exact)]
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("n_patients"))
              .select(F.lit(i).cast("int").alias("step_order"), F.lit(name).alias("step"), "n_patients")
              for i, name, df in steps]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
