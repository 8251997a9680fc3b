"""Derived model tables: visit roll-up, visit details, eras and coverage periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import day_of
from cohortlake.functions.joins import bounded_broadcast, join_null_safe
from cohortlake.functions.values import parse_decimal
from cohortlake.operators.cdm import CdmSource
from cohortlake.operators.intervals import (label_merged_intervals, merge_intervals,
                                            previous_in_order, runs)

ERA_GAP_DAYS = 30


def _with_intervals(encounters: DataFrame) -> DataFrame:
    """Encounters with their class, trimmed and lower-cased, and day interval.

    s: day of START; e: day of STOP, or s when STOP is NULL or before START.
    """
    s = day_of("START")
    e = F.when(F.col("STOP").isNull() | (F.col("STOP") < F.col("START")), s).otherwise(day_of("STOP"))
    return encounters.withColumns({"encounter_class": F.lower(F.trim("ENCOUNTERCLASS")), "s": s, "e": e})


def encounter_intervals(src: CdmSource) -> DataFrame:
    """Distinct encounters of known patients with class and day interval."""
    return _with_intervals(src.known_visits).select(
        "person_id", "visit_occurrence_id", "START", "STOP", "encounter_class", "s", "e")


def visit_rollup(src: CdmSource, gap_days: int = 1) -> DataFrame:
    """Merge each patient's overlapping or adjacent encounters of one class.

    Unknown patients drop out after merging, when few rows are left to join.
    """
    iv = _with_intervals(src["encounters"].select("Id", "PATIENT", "ENCOUNTERCLASS", "START", "STOP")
                         .dropDuplicates(["Id"]))
    merged = merge_intervals(iv, ["PATIENT", "encounter_class"], "s", "e", gap_days, "n_encounters")
    known = src["patients"].select(F.col("Id").alias("PATIENT")).distinct()
    return merged.join(known, "PATIENT", "left_semi").select(F.col("PATIENT").alias("patient"), "encounter_class",
                         F.col("s").alias("visit_start_date"), F.col("e").alias("visit_end_date"),
                         "n_encounters")


def visit_detail(src: CdmSource, gap_days: int = 1) -> DataFrame:
    """Every encounter as a visit detail with its rolled-up visit and predecessor.

    The parent is the smallest detail id among the encounters merged into the
    same rolled-up visit; each encounter learns its visit number from the
    per-day merge table, by an equi-join on (person, class, start day). Visit
    ids follow the order of encounter Ids, so they settle ties of START.
    """
    iv = encounter_intervals(src)
    labelled = label_merged_intervals(iv, ["person_id", "encounter_class"], "s", "e", gap_days, "_visit")
    parent = labelled.groupBy("person_id", "encounter_class", "_visit") \
        .agg(F.min("visit_occurrence_id").alias("parent_visit_id"))
    with_parent = join_null_safe(labelled, parent, ["person_id", "encounter_class", "_visit"])
    ordered = previous_in_order(with_parent, ["person_id"], "s", ["START", "visit_occurrence_id"],
                                "visit_occurrence_id", "preceding_visit_detail_id")
    return ordered.select(F.col("visit_occurrence_id").alias("visit_detail_id"), "person_id",
                          F.col("s").alias("visit_detail_start_date"),
                          day_of("STOP").alias("visit_detail_end_date"),
                          "parent_visit_id", "preceding_visit_detail_id")


def payer_plan_period(src: CdmSource) -> DataFrame:
    """Consecutive runs of encounters with the same payer, per person."""
    v = src.known_visits.where(F.col("PAYER").isNotNull()).select(
        "person_id", "visit_occurrence_id", "START", "PAYER", day_of("START").alias("_day"))
    numbered = runs(v, ["person_id"], "_day", ["START", "visit_occurrence_id"], "PAYER")
    return (numbered.groupBy("person_id", "run_no")
            .agg(F.first("PAYER").alias("payer_source_value"),
                 F.min("_day").alias("payer_plan_period_start_date"),
                 F.max("_day").alias("payer_plan_period_end_date"),
                 F.count("*").cast("long").alias("n_encounters"))
            .drop("run_no"))


def drug_ingredient_exposures(src: CdmSource) -> DataFrame:
    """Medication rows of known patients, once per standard RxNorm ingredient.

    Columns: person_id, drug_concept_id (the clinical drug),
    ingredient_concept_id, START, STOP, s, e (s: day of START; e: day of
    STOP, or s when STOP is NULL or earlier).
    """
    concept = src["concept"]
    med = src.lookup(src["medications"], "CODE", "RxNorm", "drug_concept_id", unmapped=None, cast="long")
    med = med.where(F.col("drug_concept_id").isNotNull())
    ingredients = concept.where((F.col("vocabulary_id") == "RxNorm")
                                & (F.col("concept_class_id") == "Ingredient")
                                & (F.col("standard_concept") == "S")).select("concept_id")
    links = (src["concept_ancestor"]
             .join(ingredients, F.col("ancestor_concept_id") == F.col("concept_id"), "left_semi")
             .select(F.col("ancestor_concept_id").alias("ingredient_concept_id"),
                     F.col("descendant_concept_id").alias("_drug")).distinct())
    links = bounded_broadcast(links)
    rows = med.join(links, med["drug_concept_id"] == links["_drug"]).drop("_drug")
    rows = src.with_person(rows)
    s = day_of("START")
    e = F.when(F.col("STOP").isNull() | (day_of("STOP") < s), s).otherwise(day_of("STOP"))
    return rows.select("person_id", "drug_concept_id", "ingredient_concept_id", "START", "STOP",
                       s.alias("s"), e.alias("e"))


def drug_intervals(src: CdmSource) -> DataFrame:
    """Ingredient exposures as (person_id, concept_id, s, e)."""
    return drug_ingredient_exposures(src).select("person_id", F.col("ingredient_concept_id").alias("concept_id"), "s", "e")


def condition_intervals(src: CdmSource) -> DataFrame:
    """Condition occurrences with a standard concept as (person_id, concept_id, s, e)."""
    cond = src.lookup(src["conditions"], "CODE", "SNOMED", "concept_id", unmapped=None, cast="long")
    cond = src.with_person(cond.where(F.col("concept_id").isNotNull()))
    s = F.col("START")
    return cond.select("person_id", "concept_id", s.alias("s"),
                       F.greatest(F.coalesce(F.col("STOP"), F.date_add(s, 1)), s).alias("e"))


def drug_era(src: CdmSource, gap_days: int = ERA_GAP_DAYS) -> DataFrame:
    """Ingredient eras: exposures at most ``gap_days`` apart merged per person."""
    rows = drug_ingredient_exposures(src)
    merged = merge_intervals(rows, ["person_id", "ingredient_concept_id"], "s", "e", gap_days,
                             "drug_exposure_count")
    return merged.select("person_id", F.col("ingredient_concept_id").alias("drug_concept_id"),
                         F.col("s").alias("drug_era_start_date"), F.col("e").alias("drug_era_end_date"),
                         "drug_exposure_count")


def dose_era(src: CdmSource, gap_days: int = ERA_GAP_DAYS) -> DataFrame:
    """Eras of constant dose and unit per person and ingredient."""
    rows = drug_ingredient_exposures(src)
    strength = src["drug_strength"].select(
        F.col("drug_concept_id").alias("_ds_drug"), F.col("ingredient_concept_id").alias("_ds_ing"),
        parse_decimal("amount_value").alias("_dose"),
        F.col("amount_unit_concept_id").alias("unit_concept_id"))
    strength = bounded_broadcast(strength)
    dosed = rows.join(strength, (rows["drug_concept_id"] == strength["_ds_drug"])
                      & (rows["ingredient_concept_id"] == strength["_ds_ing"]))
    dosed = dosed.where(F.col("_dose").isNotNull() & F.col("unit_concept_id").isNotNull())
    merged = merge_intervals(dosed, ["person_id", "ingredient_concept_id", "unit_concept_id", "_dose"],
                             "s", "e", gap_days, "_n")
    return merged.select("person_id", F.col("ingredient_concept_id").alias("drug_concept_id"),
                         F.col("unit_concept_id").cast("long"),
                         F.col("_dose").cast("double").alias("dose_value"),
                         F.col("s").alias("dose_era_start_date"), F.col("e").alias("dose_era_end_date"))


def condition_era(src: CdmSource, gap_days: int = ERA_GAP_DAYS) -> DataFrame:
    """Eras of one condition concept per person; no roll-up to ancestors."""
    rows = condition_intervals(src).withColumnRenamed("concept_id", "condition_concept_id")
    merged = merge_intervals(rows, ["person_id", "condition_concept_id"], "s", "e", gap_days,
                             "condition_occurrence_count")
    return merged.select("person_id", "condition_concept_id",
                         F.col("s").alias("condition_era_start_date"),
                         F.col("e").alias("condition_era_end_date"), "condition_occurrence_count")
