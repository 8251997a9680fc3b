"""The cohort against others: survival, baseline records, readmissions and matched controls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.dates import as_date
from cohortlake.functions.joins import bounded_broadcast
from cohortlake.operators import cdm, keys
from cohortlake.operators.cohorts import Study
from cohortlake.operators.eras import visit_rollup
from cohortlake.session import new_work_dir
from cohortlake.sources import sinks

BASELINE_DAYS = 365
READMISSION_DAYS = 30
FIRST_DRAWS = 16


def cohort_survival(study: Study, as_of: dt.date | str = cdm.DEFAULT_AS_OF) -> DataFrame:
    """Product-limit estimate of survival by days since the index date.

    Members are folded to one row per follow-up day first, so the running
    sums see calendar days, however large the cohort is.
    """
    last = as_date(as_of)
    died = F.coalesce(F.col("DEATHDATE") <= last, F.lit(False))
    members = study.cohort.join(study.src.person_rows.select("person_id", "DEATHDATE"), "person_id")
    days = (members.select(F.datediff(F.when(died, F.col("DEATHDATE")).otherwise(last), "index_date")
                           .alias("days_from_index"), died.cast("long").alias("died"))
            .where("days_from_index >= 0").groupBy("days_from_index")
            .agg(F.count("*").alias("n"), F.sum("died").alias("n_deaths")))
    later = Window.orderBy(F.desc("days_from_index"))
    earlier = Window.orderBy("days_from_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("n_at_risk", F.sum("n").over(later)).where("n_deaths > 0")
    staying = 1 - F.col("n_deaths") / F.col("n_at_risk")
    return days.withColumn("survival", F.product(staying).over(earlier)).select(
        "days_from_index", "n_at_risk", "n_deaths", "survival")


def baseline_covariates(study: Study, days: int = BASELINE_DAYS) -> DataFrame:
    """Records per member, domain and concept in the ``days`` before the index date."""
    src = study.src
    members = bounded_broadcast(study.cohort)
    domains = (("condition", cdm.condition_rows, "condition_concept_id", "condition_start_date"),
               ("drug", cdm.drug_rows, "drug_concept_id", "drug_exposure_start_date"),
               ("procedure", cdm.procedure_rows, "procedure_concept_id", "procedure_date"),
               ("measurement", cdm.measurement_rows, "measurement_concept_id", "measurement_date"))
    found = None
    for domain, rows, concept, day in domains:
        part = (rows(src, with_visits=False).where(F.col(concept) != 0).join(members, "person_id")
                .select("person_id", F.lit(domain).alias("domain"), F.col(concept).cast("long").alias("concept_id"),
                        F.datediff("index_date", day).alias("before"))
                .where(F.col("before").between(1, days)))
        found = part if found is None else found.unionByName(part)
    return found.groupBy("person_id", "domain", "concept_id").agg(
        F.count("*").alias("n_records"), F.min("before").alias("days_before_index"))


def condition_excess(study: Study) -> DataFrame:
    """Conditions of members against those expected from other patients of their birth year and gender.

    A patient has a concept through any condition at or below it. Members of
    a group without other patients are left out.
    """
    src = study.src
    people = src.person_rows.where("GENDER IS NOT NULL AND BIRTHDATE IS NOT NULL").select(
        "person_id", F.lower("GENDER").alias("gender"), F.year("BIRTHDATE").alias("year"))
    members = study.cohort.select("person_id", F.lit(True).alias("member"))
    people = people.join(members, "person_id", "left").withColumn("member", F.coalesce("member", F.lit(False)))
    groups = people.groupBy("gender", "year").agg(
        F.count_if("member").alias("members"), F.count_if(~F.col("member")).alias("others")).where("others > 0")
    groups = groups.checkpoint()
    n_members = groups.agg(F.coalesce(F.sum("members"), F.lit(0))).first()[0]
    codes = src.code_map("SNOMED").select(F.col("concept_code").alias("CODE"), F.col("concept_id").cast("long"))
    above = src["concept_ancestor"].select(F.col("descendant_concept_id").alias("concept_id"), "ancestor_concept_id")
    covering = codes.join(above, "concept_id").select("CODE", F.col("ancestor_concept_id").cast("long").alias("concept_id"))
    covering = bounded_broadcast(covering.unionByName(codes).distinct())
    held = src.with_person(src["conditions"].select("PATIENT", "CODE").distinct().join(covering, "CODE")
                           .select("PATIENT", "concept_id").distinct())
    counts = held.join(people, "person_id").groupBy("concept_id", "gender", "year").agg(
        F.count_if("member").alias("n_with"), F.count_if(~F.col("member")).alias("others_with"))
    expected = F.sum(F.col("members") * F.col("others_with") / F.col("others"))
    return (counts.join(bounded_broadcast(groups), ["gender", "year"]).groupBy("concept_id")
            .agg(F.sum("n_with").alias("n_with"), expected.alias("expected")).where("n_with > 0")
            .select(F.col("concept_id").alias("condition_concept_id"), "n_with", F.lit(n_members).cast("long").alias("n_members"),
                    "expected", F.try_divide("n_with", "expected").alias("ratio")))


def hospital_readmissions(study: Study, days: int = READMISSION_DAYS) -> DataFrame:
    """Share of inpatient stays followed by another within ``days``, by year and cohort membership.

    Merged stays of a patient never touch, so only the next one can be a
    readmission.
    """
    stays = visit_rollup(study.src).where("encounter_class = 'inpatient'")
    following = F.lead("visit_start_date").over(Window.partitionBy("patient").orderBy("visit_start_date"))
    stays = stays.select("patient", "visit_end_date", F.coalesce(
        F.datediff(following, "visit_end_date") <= days, F.lit(False)).alias("readmitted"))
    members = (study.cohort.join(study.src.person_rows.select("person_id", "Id"), "person_id")
               .select(F.col("Id").alias("patient"), F.lit(True).alias("member")))
    counts = (stays.join(members, "patient", "left")
              .groupBy(F.year("visit_end_date").alias("year"), F.coalesce("member", F.lit(False)).alias("in_cohort"))
              .agg(F.count("*").alias("n_stays"), F.count_if("readmitted").alias("n_readmitted")))
    return counts.withColumn("readmission_rate", F.col("n_readmitted") / F.col("n_stays"))


def matched_controls(study: Study, k: int = 4, seed: int = 20240101) -> DataFrame:
    """Up to ``k`` controls for each case, of the same gender and birth year.

    A control never has the disease, was born by the case's index date and
    outlives it. Every case draws random places in the list of its gender and
    year and keeps the first eligible people, so cases are never paired with
    whole lists. Cases still short draw four times as many places afresh; once
    that covers the list, they go through all of it. The same seed and patients
    give the same controls.
    """
    people = study.src.person_rows.where("GENDER IS NOT NULL AND BIRTHDATE IS NOT NULL").select(
        "person_id", F.lower("GENDER").alias("gender"), F.year("BIRTHDATE").alias("year"), "BIRTHDATE", "DEATHDATE")
    out = new_work_dir(study.spark, "matched-controls")
    free = people.join(study.cohort, "person_id", "left_anti").withColumn("mark", F.xxhash64(F.lit(seed), "person_id"))
    listed = sinks.write_and_read(keys.rank_keys(free, ["gender", "year", "mark", "person_id"], "place"), f"{out}/listed")
    lists = listed.groupBy("gender", "year").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    waiting = sinks.write_and_read(
        people.join(study.cohort, "person_id").join(lists, ["gender", "year"])
        .select(F.col("person_id").alias("case_person_id"), "index_date", "first", "n"), f"{out}/cases")
    controls = listed.select("place", F.col("person_id").alias("control_person_id"), "BIRTHDATE", "DEATHDATE")
    drawn, draws = [], FIRST_DRAWS
    while not waiting.isEmpty():
        whole = F.col("n") <= draws
        attempts = F.sequence(F.lit(0).cast("long"), F.when(whole, F.col("n")).otherwise(F.lit(draws)) - 1)
        chance = F.xxhash64(F.lit(seed), F.lit(draws), "case_person_id", "attempt")
        tries = waiting.select("*", F.explode(attempts).alias("attempt")).select(
            "case_person_id", "index_date", F.when(whole, chance).otherwise(F.col("attempt")).alias("turn"),
            (F.col("first") + F.when(whole, F.col("attempt")).otherwise(F.pmod(chance, F.col("n")))).alias("place"))
        fits = (F.col("BIRTHDATE") <= F.col("index_date")) & (
            F.col("DEATHDATE").isNull() | (F.col("DEATHDATE") > F.col("index_date")))
        found = (tries.join(controls, "place").where(fits)
                 .groupBy("case_person_id", "control_person_id", "index_date").agg(F.min("turn").alias("turn")))
        turn = F.row_number().over(Window.partitionBy("case_person_id").orderBy("turn", "control_person_id"))
        best = sinks.write_and_read(found.withColumn("rank", turn).where(F.col("rank") <= k), f"{out}/found-{draws}")
        done = best.where(F.col("rank") == k).select("case_person_id")
        short = waiting.where(~whole).join(done, "case_person_id", "left_anti")
        waiting = sinks.write_and_read(short, f"{out}/waiting-{draws}")
        drawn.append(best.join(waiting.select("case_person_id"), "case_person_id", "left_anti"))
        draws *= 4
    result = study.spark.createDataFrame([], "case_person_id long, control_person_id long, index_date date")
    for part in drawn:
        result = result.unionByName(part.select(*result.columns))
    return sinks.write_and_read(result, f"{out}/controls")
