"""Exact medians and sketch quantiles against numpy."""

import math
import random

import numpy as np

from cohortlake.operators.stats import approx_quantiles, exact_median


def test_exact_median_with_a_hot_group_and_repeats(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(6000):
        g = "hot" if i % 2 == 0 else f"g{rnd.randint(0, 30)}"
        rows.append((g, float(rnd.choice([1, 2, 2, 3, rnd.random() * 10]))))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert math.isclose(got[g], float(np.median(vals)), rel_tol=1e-12)


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(4)
    vals = [rnd.gauss(10, 3) for _ in range(20000)]
    df = spark.createDataFrame([("x", v) for v in vals], "g string, v double")
    row = approx_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    ordered = sorted(vals)
    n = len(vals)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        rank = ordered.index(row[name]) + 1
        assert abs(rank - target) <= 0.01 * n
