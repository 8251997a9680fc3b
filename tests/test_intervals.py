"""Interval merging, runs and predecessors against brute-force Python versions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from cohortlake.operators.intervals import (intervals_in_force, label_merged_intervals, merge_intervals,
                                            previous_in_order, runs)

D0 = dt.date(2020, 1, 1)


def brute_merge(rows, gap):
    out = []
    by_group = {}
    for g, s, e in rows:
        by_group.setdefault(g, []).append((s, e))
    for g, items in by_group.items():
        items.sort()
        cur = None
        for s, e in items:
            if cur and s <= cur[1] + dt.timedelta(days=gap):
                cur = (cur[0], max(cur[1], e), cur[2] + 1)
            else:
                if cur:
                    out.append((g, *cur))
                cur = (s, e, 1)
        out.append((g, *cur))
    return sorted(out)


def random_intervals(n, seed, hot_share=0.3):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = "hot" if rnd.random() < hot_share else f"g{rnd.randint(0, 20)}"
        s = D0 + dt.timedelta(days=rnd.randint(0, 400))
        e = s + dt.timedelta(days=rnd.choice([0, 0, 1, 5, 29, 30, 31, 90]))
        rows.append((g, s, e))
    return rows


def test_merge_matches_brute_force_with_a_hot_group(spark):
    rows = random_intervals(2000, 7)
    df = spark.createDataFrame(rows, "g string, s date, e date").repartition(5)
    for gap in (0, 1, 30):
        got = sorted(tuple(r) for r in merge_intervals(df, ["g"], "s", "e", gap, "n")
                     .select("g", "s", "e", "n").collect())
        assert got == brute_merge(rows, gap)


def test_nested_intervals_and_gap_edges(spark):
    def d(k):
        return D0 + dt.timedelta(days=k)

    rows = [("p", d(0), d(100)), ("p", d(10), d(20)), ("p", d(130), d(131)),  # 30 days after 100: joins
            ("p", d(162), d(163))]  # 31 days after 131: new interval
    df = spark.createDataFrame(rows, "g string, s date, e date")
    got = sorted(tuple(r) for r in merge_intervals(df, ["g"], "s", "e", 30, "n").select("g", "s", "e", "n").collect())
    assert got == [("p", d(0), d(131), 3), ("p", d(162), d(163), 1)]


def test_labels_agree_with_merged_intervals(spark):
    rows = random_intervals(500, 3)
    df = spark.createDataFrame(rows, "g string, s date, e date")
    labelled = label_merged_intervals(df, ["g"], "s", "e", 1, "k")
    per = labelled.groupBy("g", "k").agg(F.min("s").alias("s"), F.max("e").alias("e"), F.count("*").alias("n"))
    got = sorted(tuple(r) for r in per.select("g", "s", "e", "n").collect())
    assert got == brute_merge(rows, 1)


def test_runs_and_previous_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(1500):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 10)}"
        ts = dt.datetime(2020, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 60))
        rows.append((g, ts, f"id{i:05d}", rnd.choice("AAB")))
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz, id string, v string") \
        .withColumn("day", F.to_date("ts"))
    numbered = runs(df, ["g"], "day", ["ts", "id"], "v", "run")
    prev = previous_in_order(df, ["g"], "day", ["ts", "id"], "id", "prev")
    got_runs = {r["id"]: r["run"] for r in numbered.collect()}
    got_prev = {r["id"]: r["prev"] for r in prev.collect()}
    by_group = {}
    for g, ts, i, v in rows:
        by_group.setdefault(g, []).append((ts, i, v))
    for g, items in by_group.items():
        items.sort()
        run, last_v, last_id = 0, None, None
        for ts, i, v in items:
            if v != last_v:
                run += 1
            assert got_runs[i] == run
            assert got_prev[i] == last_id
            last_v, last_id = v, i


def test_intervals_in_force_match_brute_force(spark):
    rng = random.Random(6)
    spans = []
    for _ in range(400):
        s = D0 + dt.timedelta(days=rng.randint(-90, 400))
        e = rng.choice([None, s, s + dt.timedelta(days=rng.randint(0, 250)), s - dt.timedelta(days=1)])
        spans += [(rng.choice("hhhhabc"), rng.choice("xy"), s, e)] * rng.choice([1, 1, 2])
    days = [(rng.choice("hhabcz"), D0 + dt.timedelta(days=rng.randint(-100, 300))) for _ in range(300)] + [("h", None)]
    got = intervals_in_force(spark.createDataFrame(days, "g string, day date"),
                             spark.createDataFrame(spans, "g string, label string, s date, e date"), "g", "day", ["label"])
    expected = set()
    for g, day in set(days) - {("h", None)}:
        for label in "xy":
            found = [s for k, x, s, e in spans if (k, x) == (g, label) and s <= day and (e is None or day <= e)]
            if found:
                expected.add((g, day, label, len(found), min(found)))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_intervals_in_force_without_rows(spark):
    days, spans = spark.createDataFrame([], "g string, day date"), spark.createDataFrame([], "g string, label string, s date, e date")
    assert intervals_in_force(days, spans, "g", "day", ["label"]).count() == 0
