"""Disease cohort and the study analyses built on it.

The cohort is every person with the disease or a descendant condition; the
index date is their earliest such condition start. Concept sets are turned
into small code sets first, so each fact table is filtered by a broadcast
join before its rows are shuffled to the person key map.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import day_of
from cohortlake.functions.joins import bounded_broadcast
from cohortlake.functions.values import share
from cohortlake.operators.cdm import CdmSource, map_measurements, measurement_observations
from cohortlake.operators.intervals import intervals_in_force
from cohortlake.operators.vocabulary import (DEFAULT_AGENTS, codes_of_concepts, expand_descendants,
                                             resolve_codes, resolve_ingredients, resolve_one)
from cohortlake.session import checkpoint_root

# Rheumatoid arthritis, the default study disease (SNOMED).
DEFAULT_DISEASE_CODE = "69896004"
# Comorbidity labels and their SNOMED codes.
DEFAULT_COMORBIDITIES: tuple[tuple[str, str], ...] = (
    ("Cardiovascular disease", "49601007"),
    ("Osteoporosis", "64859006"),
    ("Depressive disorder", "35489007"),
    ("Diabetes mellitus", "73211009"),
)
# Inflammatory markers and their LOINC codes.
DEFAULT_MARKERS: tuple[tuple[str, str], ...] = (
    ("C-reactive protein", "1988-5"),
    ("Erythrocyte sedimentation rate", "4537-7"),
)


class StudyError(RuntimeError):
    """A study cannot run: unresolved disease code or empty cohort."""


class Study:
    """One disease study over mapped extracts.

    Holds the resolved disease concept and the persisted cohort, so every
    analysis of the study reuses them instead of recomputing the cohort.
    """

    def __init__(self, src: CdmSource, disease_code: str = DEFAULT_DISEASE_CODE,
                 comorbidities: Sequence[tuple[str, str]] = DEFAULT_COMORBIDITIES,
                 markers: Sequence[tuple[str, str]] = DEFAULT_MARKERS,
                 agents: dict[str, Sequence[str]] | None = None):
        self.src = src
        self.disease_code = disease_code
        self.comorbidities = tuple(comorbidities)
        self.markers = tuple(markers)
        self.agents = agents or DEFAULT_AGENTS

    @property
    def spark(self):
        return self.src["concept"].sparkSession

    @cached_property
    def snomed(self) -> DataFrame:
        return self.src.code_map("SNOMED")

    @cached_property
    def disease_concept_id(self) -> int:
        cid = resolve_one(self.src["concept"], "SNOMED", self.disease_code)
        if cid is None:
            raise StudyError(f"disease code {self.disease_code!r} has no standard SNOMED concept")
        return cid

    def condition_codes_under(self, roots: DataFrame) -> DataFrame:
        """Condition codes whose concept descends from a root (self row counts).

        ``roots`` has ``concept_id`` plus label columns, which are kept.
        """
        desc = expand_descendants(self.src["concept_ancestor"], roots)
        return codes_of_concepts(self.snomed, desc, "descendant_concept_id").drop("descendant_concept_id")

    @cached_property
    def disease_codes(self) -> DataFrame:
        """Condition codes under the disease, kept in memory: every analysis filters by them."""
        roots = self.spark.createDataFrame([(self.disease_concept_id,)], "concept_id long")
        return self.condition_codes_under(roots).select("code").distinct().cache()

    @cached_property
    def cohort(self) -> DataFrame:
        """(person_id, index_date), persisted; raises when empty."""
        cohort = disease_cohort_rows(self.src, self.disease_codes)
        checkpoint_root(self.spark)
        cohort = cohort.checkpoint(eager=True)
        self._size = cohort.count()
        if self._size == 0:
            raise StudyError("the disease cohort is empty")
        return cohort

    @cached_property
    def cohort_size(self) -> int:
        self.cohort
        return self._size

    # -- comorbidities ---------------------------------------------------

    @cached_property
    def comorbidity_labels(self) -> DataFrame:
        """(comorbidity, snomed_code, concept_id) with NULL for unresolved codes."""
        entries = [("SNOMED", code, label) for label, code in self.comorbidities]
        df = resolve_codes(self.src["concept"], self.spark.createDataFrame(
            entries, "vocabulary_id string, code string, label string"))
        return df.select(F.col("label").alias("comorbidity"), F.col("code").alias("snomed_code"),
                         F.col("concept_id").cast("int").alias("concept_id"))

    def comorbid_members(self, before_index: bool = False) -> DataFrame:
        """Distinct (comorbidity, person_id) of cohort members with the comorbidity."""
        roots = self.comorbidity_labels.where(F.col("concept_id").isNotNull()) \
            .select("comorbidity", F.col("concept_id").cast("long"))
        label_codes = bounded_broadcast(self.condition_codes_under(roots).distinct())
        cond = self.src["conditions"]
        # One row per patient and label before the joins: a patient's many records never gather in one task.
        hits = (cond.join(label_codes, cond["CODE"] == label_codes["code"])
                .groupBy("PATIENT", "comorbidity").agg(F.min("START").alias("START")))
        hits = self.src.with_person(hits).join(self.cohort, "person_id")
        if before_index:
            hits = hits.where(F.col("START") <= F.col("index_date"))
        return hits.select("comorbidity", "person_id")

    # -- markers -----------------------------------------------------------

    @cached_property
    def marker_concepts(self) -> DataFrame:
        """(marker, code, concept_id) of markers that resolve."""
        entries = [("LOINC", code, label) for label, code in self.markers]
        df = resolve_codes(self.src["concept"], self.spark.createDataFrame(
            entries, "vocabulary_id string, code string, label string"))
        return df.where(F.col("concept_id").isNotNull()).select(
            F.col("label").alias("marker"), "code", "concept_id")

    # -- treatments ----------------------------------------------------------

    @cached_property
    def ingredient_codes(self) -> DataFrame:
        """(code, ingredient_concept_id, ingredient, drug_class) for drug codes."""
        ingredients = resolve_ingredients(self.src["concept"], self.agents) \
            .withColumnRenamed("concept_id", "ingredient_concept_id")
        desc = expand_descendants(self.src["concept_ancestor"], ingredients, "ingredient_concept_id")
        rx = self.src.code_map("RxNorm")
        return codes_of_concepts(rx, desc, "descendant_concept_id").drop("descendant_concept_id").cache()

    def drug_exposure_rows(self) -> DataFrame:
        """Medication rows of cohort members per study ingredient (one per ingredient)."""
        codes = bounded_broadcast(self.ingredient_codes)
        med = self.src["medications"]
        rows = med.join(codes, med["CODE"] == codes["code"])
        rows = self.src.with_person(rows).join(self.cohort, "person_id")
        return rows.withColumn("exposure_date", day_of("START"))


def disease_cohort_rows(src: CdmSource, disease_codes: DataFrame) -> DataFrame:
    """(person_id, index_date) of known patients with a condition in the code set."""
    cond = src["conditions"]
    codes = bounded_broadcast(disease_codes.select(F.col("code").alias("_dcode")))
    hits = cond.join(codes, cond["CODE"] == codes["_dcode"], "left_semi")
    first = hits.groupBy("PATIENT").agg(F.min("START").alias("index_date"))
    return src.with_person(first).select("person_id", "index_date")


def disease_cohort(study: Study) -> DataFrame:
    return study.cohort.select("person_id", "index_date")


def cohort_size(study: Study) -> DataFrame:
    return study.spark.createDataFrame([(study.cohort_size,)], "n_cohort bigint")


def _prevalence(labels: DataFrame, counts: DataFrame, n_cohort: int) -> DataFrame:
    joined = labels.join(counts, "comorbidity", "left")
    resolved = F.col("concept_id").isNotNull()
    n_with = F.when(resolved, F.coalesce(F.col("n"), F.lit(0))).cast("long")
    return joined.select(
        "comorbidity", "snomed_code", "concept_id", n_with.alias("n_with"),
        F.lit(n_cohort).cast("long").alias("n_cohort"),
        F.when(resolved, share(F.coalesce(F.col("n"), F.lit(0)), F.lit(n_cohort))).alias("prevalence"))


def comorbidity_prevalence(study: Study, before_index: bool = False) -> DataFrame:
    """Share of members with each comorbidity (any time, or by the index date)."""
    counts = study.comorbid_members(before_index).groupBy("comorbidity").agg(F.count("*").alias("n"))
    return _prevalence(study.comorbidity_labels, counts, study.cohort_size)


def resolved_labels(study: Study) -> list[str]:
    """Names of the comorbidity labels whose code resolves (a short list)."""
    rows = study.comorbidity_labels.where(F.col("concept_id").isNotNull()).select("comorbidity").collect()
    return sorted(r[0] for r in rows)


def comorbidity_prevalence_by_sex(study: Study) -> DataFrame:
    """Prevalence per resolved label and recorded gender value (NULL its own group)."""
    gender = study.src.person_rows.select("person_id", F.col("GENDER").alias("gender_source_value"))
    members = study.cohort.join(gender, "person_id")
    sizes = members.groupBy("gender_source_value").agg(F.count("*").alias("n_cohort"))
    labels = resolved_labels(study)
    if not labels:
        return study.spark.createDataFrame(
            [], "comorbidity string, gender_source_value string, n_with bigint, n_cohort bigint, "
                "prevalence double")
    # every (resolved label, gender group) pair, generated from the label list
    grid = sizes.withColumn("comorbidity", F.explode(F.array(*[F.lit(x) for x in labels])))
    with_ = (study.comorbid_members().join(gender, "person_id")
             .groupBy("comorbidity", "gender_source_value").agg(F.count("*").alias("n_with")))
    out = grid.join(with_, grid["comorbidity"].eqNullSafe(with_["comorbidity"])
                    & grid["gender_source_value"].eqNullSafe(with_["gender_source_value"]), "left")
    n_with = F.coalesce(with_["n_with"], F.lit(0)).cast("long")
    return out.select(grid["comorbidity"], grid["gender_source_value"], n_with.alias("n_with"),
                      grid["n_cohort"].cast("long").alias("n_cohort"),
                      share(n_with, grid["n_cohort"]).alias("prevalence"))


def comorbidity_pair_counts(study: Study) -> DataFrame:
    """Members having both comorbidities of each pair of resolved labels.

    Each member's labels become one small array, whose pairs are counted in
    one more aggregation; pairs that nobody has count 0.
    """
    labels = resolved_labels(study)
    pairs = [(i, j, a, b) for i, a in enumerate(labels) for j, b in enumerate(labels) if i < j]
    if not pairs:
        return study.spark.createDataFrame([], "label_a string, label_b string, n_persons bigint")
    place = F.create_map(*[x for i, label in enumerate(labels) for x in (F.lit(label), F.lit(i))])
    held = study.comorbid_members().groupBy("person_id").agg(
        F.collect_set(place[F.col("comorbidity")]).alias("held"))

    def later(i):
        return F.transform(F.filter("held", lambda j: j > i), lambda j: F.struct(i.alias("i"), j.alias("j")))

    counts = (held.select(F.inline(F.flatten(F.transform("held", later))))
              .groupBy("i", "j").agg(F.count("*").alias("n")))
    grid = study.spark.createDataFrame(pairs, "i int, j int, label_a string, label_b string")
    return grid.join(counts, ["i", "j"], "left").select(
        "label_a", "label_b", F.coalesce("n", F.lit(0)).cast("long").alias("n_persons"))


def disease_progression(study: Study) -> DataFrame:
    """Every marker measurement of cohort members with signed days from index."""
    markers = study.marker_concepts
    obs = study.src["observations"]
    codes = bounded_broadcast(markers.select(F.col("code").alias("_mcode")).distinct())
    obs = obs.join(codes, obs["CODE"] == codes["_mcode"], "left_semi")
    rows = map_measurements(study.src, measurement_observations(obs), with_visits=False)
    ids = F.broadcast(markers.select(F.col("concept_id").cast("int").alias("measurement_concept_id"),
                                     "marker"))
    rows = rows.join(ids, "measurement_concept_id").join(study.cohort, "person_id")
    return rows.select(
        "measurement_concept_id", "person_id", "measurement_date",
        F.datediff("measurement_date", "index_date").alias("days_from_index"),
        "value_as_number", "marker")


def treatment_exposures(study: Study) -> DataFrame:
    """First exposure per member and study ingredient, with class and days from index."""
    codes = bounded_broadcast(study.ingredient_codes)
    med = study.src["medications"]
    first = (med.join(codes, med["CODE"] == codes["code"])
             .groupBy("PATIENT", "ingredient_concept_id", "ingredient", "drug_class")
             .agg(F.min(day_of("START")).alias("first_exposure_date")))
    first = study.src.with_person(first).join(study.cohort, "person_id")
    return first.select("person_id", "ingredient", "drug_class", "first_exposure_date",
                        F.datediff("first_exposure_date", "index_date").alias("days_from_index"))


def marker_values_on_treatment(study: Study) -> DataFrame:
    """Every marker value of cohort members with the study drugs in force that day.

    One row per value and ingredient; a value without any has one row with
    NULL ingredient and n_exposures 0. An exposure counts from the day of START
    to the day of STOP, without end if STOP is missing, never if STOP is earlier.
    """
    values = disease_progression(study)
    start, stop = day_of("START"), day_of("STOP")
    exposures = study.drug_exposure_rows().where(stop.isNull() | (stop >= start)).select(
        "person_id", "ingredient_concept_id", "ingredient", "drug_class", start.alias("s"), stop.alias("e"))
    labels = ["ingredient_concept_id", "ingredient", "drug_class"]
    in_force = intervals_in_force(values, exposures, "person_id", "measurement_date", labels)
    return values.join(in_force, ["person_id", "measurement_date"], "left").select(
        "person_id", "marker", "measurement_date", "days_from_index", "value_as_number", "ingredient", "drug_class",
        F.coalesce("n_in_force", F.lit(0)).cast("long").alias("n_exposures"),
        F.datediff("measurement_date", "first_start").alias("days_on_drug"))


def time_to_first_treatment(exposures: DataFrame) -> DataFrame:
    """Earliest exposure row per person; same-day ties go to the first name.

    A grouped ``min`` over a struct picks the row with partial aggregation,
    so a person with many rows never needs a sorted window.
    """
    best = exposures.groupBy("person_id").agg(F.min(F.struct(
        "first_exposure_date", "ingredient", "drug_class", "days_from_index")).alias("m"))
    return best.select("person_id", F.col("m.first_exposure_date").alias("first_treatment_date"),
                       F.col("m.ingredient").alias("first_agent"),
                       F.col("m.drug_class").alias("first_agent_class"),
                       F.col("m.days_from_index").alias("days_from_index"))


def analysis_summary(study: Study) -> DataFrame:
    """Cohort size, marker rows, exposure rows and treated patients."""
    exposures = treatment_exposures(study)
    study.marker_concepts, study.ingredient_codes  # shared lookups, built before the threads start
    parts = [disease_progression(study), exposures, time_to_first_treatment(exposures)]
    # the three counts are independent jobs and run at the same time
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        n_meas, n_exp, n_treated = pool.map(lambda df: df.count(), parts)
    return study.spark.createDataFrame(
        [(study.cohort_size, n_meas, n_exp, n_treated)],
        "n_cohort bigint, n_measurement_rows bigint, n_exposure_rows bigint, n_treated bigint")
