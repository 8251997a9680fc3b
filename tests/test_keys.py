"""Dense keys: ranks independent of partitioning, row ids dense and distinct."""

import random

from cohortlake.operators import keys


def test_rank_keys_are_code_point_ranks_whatever_the_partitioning(spark):
    rnd = random.Random(5)
    ids = list({"".join(rnd.choice("0123456789abcdefé") for _ in range(6)) for _ in range(3000)})
    rows = [(i,) for i in ids for _ in range(rnd.choice([1, 1, 2]))]  # repeats count once
    expected = {k: n + 1 for n, k in enumerate(sorted(set(ids), key=lambda s: s.encode("utf-8")))}
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "Id string").repartition(parts)
        got = dict(keys.distinct_rank_keys(df, "Id", "rank", num_partitions=parts + 2).collect())
        assert got == expected


def test_dense_row_ids_cover_one_to_n(spark):
    df = spark.range(0, 5000).repartition(9).selectExpr("id % 3 AS v")
    ids = [r[0] for r in keys.dense_row_ids(df, "rid").select("rid").collect()]
    assert sorted(ids) == list(range(1, 5001))


def test_upsert_keeps_existing_ids_and_is_idempotent(spark):
    first = spark.createDataFrame([("b",), ("d",)], "Id string")
    existing = keys.distinct_rank_keys(first, "Id", "pid")
    batch = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("c",)], "Id string")
    merged = keys.upsert_keys(existing, batch, "Id", "pid")
    assert dict(merged.collect()) == {"b": 1, "d": 2, "a": 3, "c": 4}
    again = keys.upsert_keys(merged, batch, "Id", "pid")
    assert dict(again.collect()) == dict(merged.collect())
