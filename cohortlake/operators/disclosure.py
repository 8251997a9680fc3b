"""Counts that can be published: small ones are hidden, and nothing shown gives them away.

Hiding the small counts of a table with totals is not enough, since a total
minus the other parts brings a hidden part back. Every count is a sum of the
finest cells, so a hidden count can be worked out exactly if its cells are a
linear combination of those of the shown counts. Counts are released one by
one, totals first, each only if no small count can be worked out afterwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.operators.analytics import member_age_bands
from cohortlake.operators.cohorts import Study, resolved_labels

ALL = "all"
# Counts below this one, zero aside, are never published.
LEAST_SHOWN = 5
# Linear combinations are exact in whole numbers modulo this prime.
PRIME = 2**31 - 1
BREAKDOWNS = ["sex", "age_band", "index_year"]


def comorbidity_cube(study: Study) -> DataFrame:
    """Members with each comorbidity by sex, age band and index year, with all totals ('all').

    ``Cohort`` counts every member. Missing values form a group 'unknown'.
    """
    labels = resolved_labels(study)
    held = study.comorbid_members().groupBy("person_id").agg(F.collect_set("comorbidity").alias("held"))
    members = member_age_bands(study).join(held, "person_id", "left").select(
        F.coalesce(F.upper("GENDER"), F.lit("unknown")).alias("sex"), F.coalesce("age_band", F.lit("unknown")).alias("age_band"),
        F.coalesce(F.year("index_date").cast("string"), F.lit("unknown")).alias("index_year"), "held")
    counts = [F.count("*").alias("n0"), *[F.count_if(F.array_contains("held", x)).alias(f"n{i}")
                                          for i, x in enumerate(labels, 1)]]
    by_label = F.array(*[F.struct(F.lit(x).alias("comorbidity"), F.col(f"n{i}").alias("n_persons"))
                         for i, x in enumerate(["Cohort", *labels])])
    totals = members.cube(*BREAKDOWNS).agg(*counts).where("n0 > 0")
    return totals.select(*[F.coalesce(c, F.lit(ALL)).alias(c) for c in BREAKDOWNS], F.inline(by_label)).select(
        "comorbidity", *BREAKDOWNS, "n_persons")


def shown_counts(places: np.ndarray, n: np.ndarray, least: int = LEAST_SHOWN) -> np.ndarray:
    """Which counts of one table with totals can be shown.

    ``places`` has a row per count and a column per breakdown, ``ALL`` marking
    a total; ``n`` holds the counts. Zeros are always shown, counts from 1 to
    ``least`` - 1 never, and the rest as far as no hidden count follows from the
    shown ones. Showing any further count would give a small one away.
    """
    show = (n == 0) | (n >= least)
    if show.all():
        return show
    filled = np.flatnonzero(n > 0)
    places, n = places[filled], n[filled]
    cells = places[(places != ALL).all(axis=1)]
    # What each count adds to the shown ones: its cells, less the combinations known already.
    news = ((places[:, None, :] == ALL) | (places[:, None, :] == cells[None, :, :])).all(axis=2).astype(np.int64)
    small = n < least
    order = np.lexsort((*places.T, -n, -(places == ALL).sum(axis=1)))
    for i in order[~small[order]]:
        columns = np.flatnonzero(news[i])
        if not len(columns):
            continue
        pivot = news[i] * pow(int(news[i, columns[0]]), -1, PRIME) % PRIME
        rows = np.flatnonzero(news[:, columns[0]])
        reduced = (news[rows] - news[rows, columns[0], None] * pivot) % PRIME
        if (small[rows] & ~reduced.any(axis=1)).any():
            show[filled[i]] = False
        else:
            news[rows] = reduced
    return show


def hide_small_counts(cube: DataFrame, least: int = LEAST_SHOWN) -> DataFrame:
    """``cube`` with NULL for every count that must stay hidden.

    Each comorbidity is a table of its own, whose size depends on the number
    of groups and calendar years, never on the number of patients.
    """
    def protect(table: pd.DataFrame) -> pd.DataFrame:
        show = shown_counts(table[BREAKDOWNS].to_numpy(dtype=str), table["n_persons"].to_numpy(), least)
        return table.assign(n_persons=table["n_persons"].astype("Int64").where(show))

    return cube.groupBy("comorbidity").applyInPandas(protect, cube.schema.simpleString()[7:-1])


def publishable_comorbidity_counts(study: Study, least: int = LEAST_SHOWN) -> DataFrame:
    return hide_small_counts(comorbidity_cube(study), least)
