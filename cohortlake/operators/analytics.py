"""Further cohort analyses: demographics, incidence, utilisation, cost,
marker trajectories and treatment patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import completed_years, day_of
from cohortlake.operators.cohorts import Study, disease_progression, time_to_first_treatment, \
    treatment_exposures
from cohortlake.operators.intervals import merge_intervals
from cohortlake.operators.stats import exact_median
from cohortlake.session import new_work_dir
from cohortlake.sources import sinks

FIRST_YEAR_DAYS = 364


def member_age_bands(study: Study) -> DataFrame:
    """(person_id, index_date, GENDER, age_band) per member, with the ten-year age band at the index date."""
    p = study.src.person_rows.select("person_id", "GENDER", "BIRTHDATE")
    m = study.cohort.join(p, "person_id")
    age = completed_years("BIRTHDATE", F.col("index_date"))
    low = F.floor(age / 10) * 10
    band = F.when(F.col("BIRTHDATE").isNotNull(),
                  F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    return m.select("person_id", "index_date", "GENDER", band.alias("age_band"))


def cohort_demographics(study: Study) -> DataFrame:
    """Members by recorded gender and ten-year age band at the index date."""
    return (member_age_bands(study).withColumnRenamed("GENDER", "gender_source_value")
            .groupBy("gender_source_value", "age_band").agg(F.count(F.lit(1)).cast("long").alias("n_persons")))


def cohort_incidence_by_year(study: Study) -> DataFrame:
    """New members per calendar year of their index date."""
    return (study.cohort.groupBy(F.year("index_date").cast("int").alias("index_year"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_new")))


def incidence_rate_by_year(study: Study, first_year: int = 2000, last_year: int = 2026) -> DataFrame:
    """New cases per 1,000 person-years at risk, per calendar year.

    A person is at risk from the later of birth and the first day of
    ``first_year`` through the earliest of death, index date and the last
    day of ``last_year``. Each person contributes one row per year of risk.
    """
    lo, hi = dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)
    p = study.src.person_rows.where(F.col("BIRTHDATE").isNotNull()) \
        .select("person_id", "BIRTHDATE", "DEATHDATE")
    p = p.join(study.cohort, "person_id", "left")
    start = F.greatest(F.col("BIRTHDATE"), F.lit(lo))
    end = F.least(F.coalesce("DEATHDATE", F.lit(hi)), F.coalesce("index_date", F.lit(hi)), F.lit(hi))
    spans = p.select("person_id", "index_date", start.alias("s"), end.alias("e")).where(F.col("s") <= F.col("e"))
    years = spans.withColumn("year", F.explode(F.sequence(F.year("s"), F.year("e"))))
    ys = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    ye = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    days = F.datediff(F.least("e", ye), F.greatest("s", ys)) + 1
    case = (F.col("index_date").isNotNull() & (F.year("index_date") == F.col("year"))
            & (F.col("index_date") >= F.col("s")) & (F.col("index_date") <= F.col("e")))
    per_year = years.groupBy("year").agg(F.sum(days).alias("_days"),
                                         F.sum(F.when(case, 1).otherwise(0)).alias("_cases"))
    grid = study.spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    out = grid.join(per_year, "year", "left")
    py = F.coalesce(F.col("_days"), F.lit(0)) / F.lit(365.25)
    return out.select(
        F.col("year").cast("int"), F.coalesce("_cases", F.lit(0)).cast("long").alias("n_cases"),
        py.alias("person_years"),
        F.when(py > 0, F.lit(1000.0) * F.coalesce("_cases", F.lit(0)) / py).alias("rate_per_1000"))


def first_year_encounters(study: Study) -> DataFrame:
    """Distinct encounters of members starting within a year from the index date."""
    v = study.src.with_person(study.src.visit_rows).join(study.cohort, "person_id")
    d = day_of("START")
    return v.where((d >= F.col("index_date")) & (d <= F.date_add("index_date", FIRST_YEAR_DAYS)))


def cohort_visit_utilisation(study: Study) -> DataFrame:
    """Encounters and persons per encounter class in the first year after index."""
    e = first_year_encounters(study).withColumn("encounter_class", F.lower(F.trim("ENCOUNTERCLASS")))
    return e.groupBy("encounter_class").agg(F.count_distinct("Id").cast("long").alias("n_encounters"),
                                            F.count_distinct("person_id").cast("long").alias("n_persons"))


def cohort_cost_first_year(study: Study) -> DataFrame:
    """Claim charges per member over the first year after index (0.00 if none)."""
    e = first_year_encounters(study).groupBy("person_id").agg(
        F.sum("TOTAL_CLAIM_COST").alias("_total"), F.count(F.lit(1)).alias("_n"))
    out = study.cohort.join(e, "person_id", "left")
    return out.select("person_id",
                      F.coalesce("_total", F.lit(0).cast("decimal(24,2)")).cast("decimal(24,2)")
                      .alias("total_charge"),
                      F.coalesce("_n", F.lit(0)).cast("long").alias("n_encounters"))


def marker_values(study: Study) -> DataFrame:
    return disease_progression(study).where(F.col("value_as_number").isNotNull())


def marker_trajectory_bins(study: Study, bin_days: int = 90, harmonised: DataFrame | None = None) -> DataFrame:
    """Per marker and 90-day bin from index: counts, mean, exact median and range.

    With ``harmonised`` values (see ``markers.harmonised_markers``) those of
    cohort members are taken, in one unit and from all laboratories.
    """
    if harmonised is None:
        v = marker_values(study)
    else:
        v = harmonised.where("harmonised_value IS NOT NULL").join(study.cohort, "person_id").select(
            "person_id", "marker", F.datediff("measurement_date", "index_date").alias("days_from_index"),
            F.col("harmonised_value").alias("value_as_number"))
    v = v.withColumn("bin", F.floor(F.col("days_from_index") / bin_days).cast("int"))
    # Statistics and medians read the values several times: map the records once.
    v = sinks.write_and_read(v.select("marker", "bin", "person_id", "value_as_number"),
                             f"{new_work_dir(study.spark, 'marker-values')}/values")
    stats = v.groupBy("marker", "bin").agg(
        F.count(F.lit(1)).cast("long").alias("n_values"),
        F.count_distinct("person_id").cast("long").alias("n_persons"),
        F.avg("value_as_number").alias("mean_value"),
        F.min("value_as_number").alias("min_value"), F.max("value_as_number").alias("max_value"))
    med = exact_median(v, ["marker", "bin"], "value_as_number")
    return stats.join(med, ["marker", "bin"]).select(
        "marker", "bin", "n_values", "n_persons", "mean_value", "median_value", "min_value", "max_value")


def marker_change_after_treatment(study: Study, window_days: int = 180) -> DataFrame:
    """Mean marker value in the 180 days before and after first treatment."""
    first = time_to_first_treatment(treatment_exposures(study)).select("person_id", "first_treatment_date")
    v = marker_values(study).join(first, "person_id")
    t = F.col("first_treatment_date")
    d = F.col("measurement_date")
    before = (d >= F.date_sub(t, window_days)) & (d <= F.date_sub(t, 1))
    after = (d >= F.date_add(t, 1)) & (d <= F.date_add(t, window_days))
    x = F.col("value_as_number")
    out = v.where(before | after).groupBy("person_id", "marker").agg(
        F.avg(F.when(before, x)).alias("mean_before"), F.avg(F.when(after, x)).alias("mean_after"),
        F.count(F.when(before, x)).cast("long").alias("n_before"),
        F.count(F.when(after, x)).cast("long").alias("n_after"))
    return out


def treatment_pathways(study: Study) -> DataFrame:
    """Members per ordered sequence of study drugs by first exposure.

    A person's sequence has at most one entry per study ingredient, so the
    per-person list is bounded by the agent list.
    """
    e = treatment_exposures(study)
    seq = e.groupBy("person_id").agg(
        F.array_sort(F.collect_list(F.struct("first_exposure_date", "ingredient"))).alias("_s"))
    path = F.array_join(F.transform("_s", lambda x: x["ingredient"]), " > ")
    return seq.groupBy(path.alias("pathway")).agg(F.count(F.lit(1)).cast("long").alias("n_persons"))


def time_to_biologic_escalation(study: Study) -> DataFrame:
    """Days from first conventional drug to first biologic, for members with both."""
    e = treatment_exposures(study)
    firsts = e.groupBy("person_id").agg(
        F.min(F.when(F.col("drug_class") == "DMARD", F.col("first_exposure_date"))).alias("first_dmard_date"),
        F.min(F.when(F.col("drug_class") == "biologic", F.col("first_exposure_date"))).alias("first_biologic_date"))
    return (firsts.where(F.col("first_dmard_date").isNotNull() & F.col("first_biologic_date").isNotNull())
            .withColumn("days_to_biologic", F.datediff("first_biologic_date", "first_dmard_date")))


def treatment_class_by_year(study: Study) -> DataFrame:
    """Members and exposures per drug class and calendar year of exposure."""
    rows = study.drug_exposure_rows()
    return (rows.groupBy(F.year("START").cast("int").alias("year"), "drug_class")
            .agg(F.count_distinct("person_id").cast("long").alias("n_persons"),
                 F.count(F.lit(1)).cast("long").alias("n_exposures")))


def treatment_persistence(study: Study, gap_days: int = 30) -> DataFrame:
    """Length of each member's first continuous course of every study ingredient.

    Exposures of one ingredient at most ``gap_days`` apart form a course
    (s: day of START; e: day of STOP, or s when STOP is NULL or earlier).
    One row per (person, ingredient): the first course's start and end,
    its length in days (both ends counted), its exposure count, and the
    number of courses overall.
    """
    rows = study.drug_exposure_rows()
    s = F.col("exposure_date")
    e = F.when(F.col("STOP").isNull() | (F.to_date("STOP") < s), s).otherwise(F.to_date("STOP"))
    iv = rows.select("person_id", "ingredient_concept_id", "ingredient", "drug_class",
                     s.alias("s"), e.alias("e"))
    courses = merge_intervals(iv, ["person_id", "ingredient_concept_id", "ingredient", "drug_class"],
                              "s", "e", gap_days, "n_exposures")
    per = courses.groupBy("person_id", "ingredient_concept_id", "ingredient", "drug_class").agg(
        F.min(F.struct("s", "e", "n_exposures")).alias("first"), F.count(F.lit(1)).cast("long").alias("n_courses"))
    return per.select(
        "person_id", "ingredient", "drug_class",
        F.col("first.s").alias("first_course_start_date"), F.col("first.e").alias("first_course_end_date"),
        (F.datediff("first.e", "first.s") + 1).alias("first_course_days"),
        F.col("first.n_exposures").alias("first_course_exposures"), "n_courses")


def cohort_follow_up(study: Study, as_of: dt.date | str = dt.date(2026, 12, 31)) -> DataFrame:
    """Observed days before and after the index date for every cohort member.

    The observation period runs from birth to death, or to ``as_of`` while
    alive; days before index count from its start (NULL without a birth
    date), days after index run to its end.
    """
    end_default = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    p = study.src.person_rows.select("person_id", "BIRTHDATE", "DEATHDATE")
    m = study.cohort.join(p, "person_id")
    end = F.coalesce(F.col("DEATHDATE"), F.lit(end_default))
    return m.select("person_id", "index_date",
                    F.datediff("index_date", "BIRTHDATE").alias("days_before_index"),
                    F.datediff(end, "index_date").alias("days_after_index"),
                    F.col("DEATHDATE").isNotNull().alias("died"))


def proportion_of_days_covered(study: Study, window_days: int = 365) -> DataFrame:
    """Share of the first year after first exposure covered by each study drug.

    Per (member, ingredient), the window runs ``window_days`` days from the
    first exposure day. Exposure intervals (s: day of START; e: day of STOP,
    or s when STOP is NULL or earlier) are merged where they overlap, so a
    day is counted once, then clipped to the window; ``pdc`` is covered days
    over ``window_days``.
    """
    rows = study.drug_exposure_rows()
    s = F.col("exposure_date")
    e = F.when(F.col("STOP").isNull() | (F.to_date("STOP") < s), s).otherwise(F.to_date("STOP"))
    keys = ["person_id", "ingredient_concept_id", "ingredient", "drug_class"]
    iv = rows.select(*keys, s.alias("s"), e.alias("e"))
    first = iv.groupBy(*keys).agg(F.min("s").alias("window_start"))
    merged = merge_intervals(iv, keys, "s", "e", 0, "_n").join(first, keys)
    window_end = F.date_add("window_start", window_days - 1)
    lo, hi = F.greatest("s", "window_start"), F.least("e", window_end)
    covered = F.when(hi >= lo, F.datediff(hi, lo) + 1).otherwise(0)
    per = merged.groupBy(*keys, "window_start").agg(F.sum(covered).cast("long").alias("days_covered"))
    return per.select("person_id", "ingredient", "drug_class", "window_start", "days_covered",
                      (F.col("days_covered") / F.lit(float(window_days))).alias("pdc"))
