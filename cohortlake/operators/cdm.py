"""Mapping of the extracts to the person-centred model tables.

Every event mapper inner-joins the shared patient key map, so rows of
unknown patients are dropped, and left-joins the shared encounter key map,
so an unknown or missing encounter gives a NULL visit. Concept lookups are
broadcast joins against small vocabulary slices and run before the
shuffles, which then move only the mapped rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import as_date, day_of
from cohortlake.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cohortlake.functions.values import parse_number
from cohortlake.operators import keys
from cohortlake.operators.vocabulary import follow_maps_to, lookup_concept, standard_code_map

# Type concept of every record: derived from an electronic health record.
EHR_TYPE_CONCEPT = 32817
# Observation types that hold text answers rather than measurements.
TEXT_TYPES = ("text", "string", "social-history")
DEFAULT_AS_OF = dt.date(2026, 12, 31)
# Columns of an encounter that no model table reads.
UNREAD_OF_VISITS = ("ORGANIZATION", "PROVIDER")


class CdmSource:
    """Extracts and vocabulary of one load, with the shared key maps.

    The key maps are built once per instance, checkpointed, and reused by
    every mapper that reads them.
    """

    def __init__(self, tables):
        self.tables = tables
        self._code_maps: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @cached_property
    def person_rows(self) -> DataFrame:
        return keys.person_rows(self["patients"])

    def prepare(self) -> None:
        """Build the patient and encounter key maps and vocabulary sizes concurrently."""
        steps = [lambda: self.person_rows, lambda: self.visit_rows, lambda: self.vocabulary_sizes]
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            list(pool.map(lambda step: step(), steps))

    @cached_property
    def person_map(self) -> DataFrame:
        return self.person_rows.select(F.col("Id").alias("_pid_key"), "person_id")

    @cached_property
    def visit_rows(self) -> DataFrame:
        return keys.visit_rows(self["encounters"].drop(*UNREAD_OF_VISITS))

    @cached_property
    def known_visits(self) -> DataFrame:
        """The encounters of known patients with both ids; fix it where several tables are made of it."""
        return self.with_person(self.visit_rows)

    @cached_property
    def visit_map(self) -> DataFrame:
        return self.visit_rows.select(F.col("Id").alias("_vid_key"), "visit_occurrence_id")

    @cached_property
    def vocabulary_sizes(self) -> dict[str, int]:
        """Distinct standard codes per vocabulary: the row count of each code map.

        One small aggregate sizes every code map, so each broadcast decision
        rests on a measured size without a job per vocabulary.
        """
        rows = (self["concept"].where(F.col("standard_concept") == "S")
                .groupBy("vocabulary_id").agg(F.count_distinct("concept_code").alias("n")).collect())
        return {r["vocabulary_id"]: r["n"] for r in rows}

    def code_map(self, vocabulary_id: str) -> DataFrame:
        """Standard code map of one vocabulary, marked for broadcast when small enough."""
        if vocabulary_id not in self._code_maps:
            m = standard_code_map(self["concept"], vocabulary_id)
            small = self.vocabulary_sizes.get(vocabulary_id, 0) <= DEFAULT_BROADCAST_ROWS
            self._code_maps[vocabulary_id] = F.broadcast(m) if small else m
        return self._code_maps[vocabulary_id]

    def lookup(self, df: DataFrame, code_col: str, vocabulary_id: str, out_col: str,
               unmapped: int | None = 0, cast: str = "int") -> DataFrame:
        """Concept of ``df[code_col]`` in one vocabulary (smallest standard id, else 0)."""
        return lookup_concept(df, code_col, self.code_map(vocabulary_id), out_col, unmapped, cast,
                              size_checked=True)

    def with_person(self, df: DataFrame, col: str = "PATIENT") -> DataFrame:
        """Inner join to the patient key map: unknown patients drop out."""
        m = self.person_map
        return df.join(m, df[col] == m["_pid_key"]).drop("_pid_key")

    def with_visit(self, df: DataFrame, col: str = "ENCOUNTER") -> DataFrame:
        """Left join to the encounter key map: unknown encounters give NULL.

        A missing encounter joins on a spread placeholder key that matches
        nothing, so NULL keys never gather in one partition of a shuffled
        join and the table is scanned once.
        """
        m = self.visit_map
        spread = [c for c in ("person_id", "CODE", "START", "DATE") if c in df.columns]
        keyed = df.withColumn("_visit_join_key", spread_null_key(df, col, spread or None))
        out = keyed.join(m, keyed["_visit_join_key"] == m["_vid_key"], "left")
        return out.drop("_visit_join_key", "_vid_key")


# Placeholder keys for missing join keys start with a control character that
# no source id contains; the suffix spreads them over this many partitions.
NULL_KEY_SPREAD = 1024


def spread_null_key(df: DataFrame, col: str, spread_cols: list[str] | None = None) -> Column:
    """``df[col]``, or for NULL a never-matching key spread by a hash of ``spread_cols``.

    Hash only columns the query reads anyway (default: all of ``df``), so the
    spreading never widens the scan.
    """
    cols = spread_cols or df.columns
    spread = F.pmod(F.xxhash64(*cols), F.lit(NULL_KEY_SPREAD)).cast("string")
    return F.coalesce(F.col(col), F.concat(F.lit("\u0001"), spread))


def person(src: CdmSource) -> DataFrame:
    """One person per distinct patient with birth parts and demographic concepts."""
    p = src.person_rows
    for col, vocab, out in (("GENDER", "Gender", "gender_concept_id"),
                            ("RACE", "Race", "race_concept_id"),
                            ("ETHNICITY", "Ethnicity", "ethnicity_concept_id")):
        p = src.lookup(p, col, vocab, out)
    b = F.col("BIRTHDATE")
    return p.select(
        "person_id", "gender_concept_id",
        F.year(b).alias("year_of_birth"), F.month(b).alias("month_of_birth"),
        F.dayofmonth(b).alias("day_of_birth"),
        b.cast("timestamp_ntz").alias("birth_datetime"),
        "race_concept_id", "ethnicity_concept_id",
        F.col("GENDER").alias("gender_source_value"), F.col("RACE").alias("race_source_value"),
        F.col("ETHNICITY").alias("ethnicity_source_value"), F.col("Id").alias("person_source_value"))


def observation_period(src: CdmSource, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One period per person, from birth to death or to ``as_of`` while alive.

    The period id reuses the person id: both are dense and one-to-one.
    """
    p = src.person_rows
    return p.select(
        F.col("person_id").alias("observation_period_id"), "person_id",
        F.col("BIRTHDATE").alias("observation_period_start_date"),
        F.coalesce(F.col("DEATHDATE"), as_date(as_of)).alias("observation_period_end_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("period_type_concept_id"))


def death(src: CdmSource) -> DataFrame:
    """One death row per patient with a death date."""
    return (src.person_rows.where(F.col("DEATHDATE").isNotNull())
            .select("person_id", F.col("DEATHDATE").alias("death_date"),
                    F.lit(EHR_TYPE_CONCEPT).alias("death_type_concept_id")))


def visit_occurrence(src: CdmSource) -> DataFrame:
    """Encounters of known patients as visits, concept through one 'Maps to' hop.

    Several 'Maps to' edges give several rows sharing one visit id.
    """
    v = src.known_visits
    hop = follow_maps_to(src["concept"], src["concept_relationship"], src["encounters"], "CODE")
    hop = bounded_broadcast(hop.withColumnRenamed("code", "_visit_code"))
    v = v.join(hop, v["CODE"] == hop["_visit_code"], "left")
    return v.select(
        "visit_occurrence_id", "person_id",
        F.coalesce("target_concept_id", F.lit(0)).cast("int").alias("visit_concept_id"),
        day_of("START").alias("visit_start_date"), day_of("STOP").alias("visit_end_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("visit_type_concept_id"),
        F.col("CODE").alias("visit_source_value"),
        F.coalesce("source_concept_id", F.lit(0)).cast("int").alias("visit_source_concept_id"))


def _event_rows(src: CdmSource, extract: str, vocabulary: str, concept_col: str,
                with_visits: bool = True) -> DataFrame:
    df = src.with_person(src.lookup(src[extract], "CODE", vocabulary, concept_col))
    return src.with_visit(df) if with_visits else _no_visit(df)


def _no_visit(df: DataFrame) -> DataFrame:
    """The row set without the encounter join, for reports that never read the visit."""
    return df.withColumn("visit_occurrence_id", F.lit(None).cast("long"))


def condition_rows(src: CdmSource, with_visits: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Condition occurrences without their row id, followed by the source columns ``keep``."""
    df = _event_rows(src, "conditions", "SNOMED", "condition_concept_id", with_visits)
    return df.select(
        "person_id", "condition_concept_id",
        F.col("START").alias("condition_start_date"), F.col("STOP").alias("condition_end_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("condition_type_concept_id"),
        F.lit(0).alias("condition_status_concept_id"), "visit_occurrence_id",
        F.col("CODE").alias("condition_source_value"),
        F.col("condition_concept_id").alias("condition_source_concept_id"), *keep)


def drug_rows(src: CdmSource, with_visits: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Drug exposures without their row id; end dates are never imputed."""
    df = _event_rows(src, "medications", "RxNorm", "drug_concept_id", with_visits)
    return df.select(
        "person_id", "drug_concept_id",
        day_of("START").alias("drug_exposure_start_date"),
        day_of("STOP").alias("drug_exposure_end_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("drug_type_concept_id"), "visit_occurrence_id",
        F.col("CODE").alias("drug_source_value"),
        F.col("drug_concept_id").alias("drug_source_concept_id"), *keep)


def procedure_rows(src: CdmSource, with_visits: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Procedure occurrences without their row id."""
    df = _event_rows(src, "procedures", "SNOMED", "procedure_concept_id", with_visits)
    return df.select(
        "person_id", "procedure_concept_id", day_of("START").alias("procedure_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("procedure_type_concept_id"), "visit_occurrence_id",
        F.col("CODE").alias("procedure_source_value"),
        F.col("procedure_concept_id").alias("procedure_source_concept_id"), *keep)


def is_text_type(col: str = "TYPE"):
    """True for text-typed observations (exact, case-sensitive); never NULL."""
    return F.coalesce(F.col(col).isin(*TEXT_TYPES), F.lit(False))


def measurement_observations(observations: DataFrame) -> DataFrame:
    """Observation records that are measurements: TYPE NULL or not a text type."""
    return observations.where(~is_text_type())


def map_measurements(src: CdmSource, observations: DataFrame, with_visits: bool = True,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Measurement rows (without row id) of already type-filtered observations.

    Without ``with_visits`` the encounter join is skipped and the visit id is
    NULL, for analyses that never read it.
    """
    df = src.lookup(observations, "CODE", "LOINC", "measurement_concept_id")
    df = src.lookup(df, "UNITS", "UCUM", "unit_concept_id")
    df = src.with_person(df)
    df = src.with_visit(df) if with_visits else _no_visit(df)
    return df.select(
        "person_id", "measurement_concept_id", day_of("DATE").alias("measurement_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("measurement_type_concept_id"),
        parse_number("VALUE").alias("value_as_number"), "unit_concept_id",
        "visit_occurrence_id", F.col("CODE").alias("measurement_source_value"),
        F.col("measurement_concept_id").alias("measurement_source_concept_id"), *keep)


def measurement_rows(src: CdmSource, with_visits: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Measurements without their row id."""
    return map_measurements(src, measurement_observations(src["observations"]), with_visits, keep)


def observation_rows(src: CdmSource, with_visits: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Text-typed observations without their row id; value kept as text."""
    obs = src["observations"].where(is_text_type())
    df = src.lookup(obs, "CODE", "LOINC", "observation_concept_id")
    df = src.lookup(df, "UNITS", "UCUM", "unit_concept_id")
    df = src.with_person(df)
    df = src.with_visit(df) if with_visits else _no_visit(df)
    return df.select(
        "person_id", "observation_concept_id", day_of("DATE").alias("observation_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("observation_type_concept_id"),
        F.col("VALUE").alias("value_as_string"), F.lit(None).cast("double").alias("value_as_number"),
        "unit_concept_id", "visit_occurrence_id", F.col("CODE").alias("observation_source_value"),
        F.col("observation_concept_id").alias("observation_source_concept_id"), *keep)


def with_row_ids(rows: DataFrame, id_col: str) -> DataFrame:
    """Prefix ``rows`` with dense row ids 1..N."""
    numbered = keys.dense_row_ids(rows, id_col)
    return numbered.select(id_col, *rows.columns)


def condition_occurrence(src: CdmSource) -> DataFrame:
    return with_row_ids(condition_rows(src), "condition_occurrence_id")


def drug_exposure(src: CdmSource) -> DataFrame:
    return with_row_ids(drug_rows(src), "drug_exposure_id")


def procedure_occurrence(src: CdmSource) -> DataFrame:
    return with_row_ids(procedure_rows(src), "procedure_occurrence_id")


def measurement(src: CdmSource) -> DataFrame:
    return with_row_ids(measurement_rows(src), "measurement_id")


def observation(src: CdmSource) -> DataFrame:
    return with_row_ids(observation_rows(src), "observation_id")


def device_rows(src: CdmSource) -> DataFrame:
    """Device exposures without their row id; end dates are never imputed."""
    df = src.lookup(src["devices"], "CODE", "SNOMED", "device_concept_id")
    df = src.with_visit(src.with_person(df))
    return df.select(
        "person_id", "device_concept_id",
        day_of("START").alias("device_exposure_start_date"),
        day_of("STOP").alias("device_exposure_end_date"),
        F.lit(EHR_TYPE_CONCEPT).alias("device_type_concept_id"),
        F.col("UDI").alias("unique_device_id"), "visit_occurrence_id",
        F.col("CODE").alias("device_source_value"),
        F.col("device_concept_id").alias("device_source_concept_id"))


def device_exposure(src: CdmSource) -> DataFrame:
    return with_row_ids(device_rows(src), "device_exposure_id")


def location(patients: DataFrame) -> DataFrame:
    """Distinct (CITY, STATE, ZIP) triples with keys; NULLs compare equal.

    Keys rank the triples (NULLs first), so they are stable for the same
    input; a heavily repeated city collapses in the distinct before the
    range shuffle.
    """
    triples = patients.select(F.col("CITY").alias("city"), F.col("STATE").alias("state"),
                              F.col("ZIP").alias("zip")).distinct()
    numbered = keys.rank_keys(triples, ["city", "state", "zip"], "location_id", drop_null=False)
    return numbered.select("location_id", "city", "state", "zip")


def care_site(organizations: DataFrame) -> DataFrame:
    """One care site per organizations row, keyed by the rank of its Id among distinct Ids."""
    ranked = organizations.join(keys.distinct_rank_keys(organizations, "Id", "care_site_id"), "Id")
    return ranked.select("care_site_id", F.col("NAME").alias("care_site_name"),
                         F.col("Id").alias("care_site_source_value"))


def provider(providers: DataFrame, organizations: DataFrame) -> DataFrame:
    """One provider row per provider, linked to its care site when known."""
    ranked = providers.join(keys.distinct_rank_keys(providers, "Id", "provider_id"), "Id")
    sites = keys.distinct_rank_keys(organizations, "Id", "care_site_id") \
        .withColumnRenamed("Id", "_org")
    joined = ranked.join(sites, ranked["ORGANIZATION"] == sites["_org"], "left")
    return joined.select("provider_id", F.col("NAME").alias("provider_name"), "care_site_id",
                         F.col("SPECIALITY").alias("specialty_source_value"),
                         F.col("GENDER").alias("gender_source_value"),
                         F.col("Id").alias("provider_source_value"))


def cost(src: CdmSource) -> DataFrame:
    """Charged, payer-paid and patient-paid amounts per mapped visit."""
    return src.known_visits.select(
        F.col("visit_occurrence_id").alias("cost_event_id"), F.lit("Visit").alias("cost_domain_id"),
        F.col("TOTAL_CLAIM_COST").alias("total_charge"),
        F.col("PAYER_COVERAGE").alias("paid_by_payer"),
        (F.col("TOTAL_CLAIM_COST") - F.col("PAYER_COVERAGE")).cast("decimal(15,2)")
        .alias("paid_by_patient"))
