"""Sketch estimates stay within their stated error of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from cohortlake.operators import cdm
from cohortlake.plans import jobs


def test_distinct_person_estimates_within_five_percent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in jobs.concept_record_counts(spark, folder).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_distinct_persons_per_concept(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, (n_rec, n_persons) in exact.items():
        assert approx[k][0] == n_rec
        assert abs(approx[k][1] - n_persons) <= 0.05 * n_persons


def test_marker_quantiles_within_rank_error(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r["code"]: r for r in jobs.approx_marker_quantiles(spark, folder).collect()}
    rows = cdm.measurement_rows(jobs.source(spark, folder))
    for code, r in got.items():
        cid = spark.read.parquet(f"{folder}/concept.parquet").where(
            (F.col("vocabulary_id") == "LOINC") & (F.col("standard_concept") == "S")
            & (F.col("concept_code") == code)).agg(F.min("concept_id")).first()[0]
        vals = sorted(x[0] for x in rows.where(F.col("measurement_concept_id") == cid)
                      .where(F.col("value_as_number").isNotNull()).select("value_as_number").collect())
        n = len(vals)
        assert r["n_values"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals.index(r[name]) + 1
            hi = n - vals[::-1].index(r[name])
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n
