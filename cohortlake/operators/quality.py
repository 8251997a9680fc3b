"""Data-quality and load reports: counts, repeats, orphans, mapping coverage.

Reports that look at repeated rows first group identical rows into one row
with its multiplicity; partial aggregation folds copies together before the
shuffle, so even one huge group of copies costs one row downstream. Where only
numbers of rows are needed, short marks are grouped in place of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.dates import is_valid_yyyymmdd
from cohortlake.functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cohortlake.functions.values import row_marks
from cohortlake.operators.cdm import spread_null_key
from cohortlake.operators.vocabulary import standard_code_maps

# Extract code columns and the vocabulary each is looked up in.
CODE_SOURCES: tuple[tuple[str, str, str, str], ...] = (
    # (report name, extract, column, vocabulary)
    ("conditions", "conditions", "CODE", "SNOMED"),
    ("procedures", "procedures", "CODE", "SNOMED"),
    ("medications", "medications", "CODE", "RxNorm"),
    ("observations", "observations", "CODE", "LOINC"),
    ("observations_units", "observations", "UNITS", "UCUM"),
)
MAIN_CODE_SOURCES = CODE_SOURCES[:4]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: Mapping[str, DataFrame], stage: str | None = None,
               count_col: str = "row_count") -> DataFrame:
    """One row per table with its row count, computed in one job."""
    frames = []
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).cast("long").alias(count_col)) \
            .select(F.lit(name).alias("table_name"), count_col)
        if stage is not None:
            row = row.select(F.lit(stage).alias("stage"), "table_name", count_col)
        frames.append(row)
    return union_all(frames)


def copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` (NULLs equal) with their multiplicity ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_rows_report(tables: Mapping[str, DataFrame],
                          id_tables: Sequence[str] = ("patients", "encounters")) -> DataFrame:
    """Rows, distinct rows, repeats and (where keyed) distinct Ids per extract."""
    frames = []
    for name, df in tables.items():
        keyed = name in id_tables
        c = copies(df.select(*row_marks(df.columns), *["Id"] * keyed))
        ids = (F.count_distinct("Id") if keyed else F.lit(None)).cast("long")
        frames.append(c.agg(F.sum("_copies").cast("long").alias("n_rows"),
                            F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
                            ids.alias("n_distinct_ids"))
                      .select(F.lit(name).alias("table_name"),
                              F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                              "n_distinct_rows",
                              (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct_rows")).cast("long")
                              .alias("n_repeated"),
                              "n_distinct_ids"))
    return union_all(frames)


def _known(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return ids.select(F.col(col).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))


def flag_links(df: DataFrame, patients: DataFrame, encounters: DataFrame | None) -> DataFrame:
    """Add ``_patient_ok`` and (when ENCOUNTER exists) ``_encounter_ok`` flags."""
    kp = _known(patients, "Id", "_patient_ok")
    out = df.join(kp, df["PATIENT"] == kp["__patient_ok_key"], "left").drop("__patient_ok_key")
    out = out.withColumn("_patient_ok", F.coalesce("_patient_ok", F.lit(False)))
    if encounters is not None and "ENCOUNTER" in df.columns:
        ke = _known(encounters, "Id", "_encounter_ok")
        keyed = out.withColumn("_enc_join_key", spread_null_key(out, "ENCOUNTER"))
        out = keyed.join(ke, keyed["_enc_join_key"] == ke["__encounter_ok_key"], "left") \
            .drop("_enc_join_key", "__encounter_ok_key") \
            .withColumn("_encounter_ok", F.coalesce("_encounter_ok", F.lit(False)))
    return out


def orphan_rows_report(tables: Mapping[str, DataFrame],
                       names: Sequence[str] = ("encounters", "conditions", "medications",
                                               "procedures", "observations")) -> DataFrame:
    """Rows of unknown patients, without an encounter, or of unknown encounters."""
    frames = []
    for name in names:
        if name not in tables:
            continue
        has_enc = "ENCOUNTER" in tables[name].columns
        df = copies(tables[name].select("PATIENT", *["ENCOUNTER"] * has_enc))
        flagged = flag_links(df, tables["patients"], tables["encounters"])
        n = F.col("_copies")
        null_enc = F.when(F.col("ENCOUNTER").isNull(), n) if has_enc else F.lit(0)
        unknown_enc = (F.when(F.col("ENCOUNTER").isNotNull() & ~F.col("_encounter_ok"), n)
                       if has_enc else F.lit(0))
        frames.append(flagged.agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(~F.col("_patient_ok"), n)).alias("n_unknown_patient"),
            F.sum(null_enc).alias("n_null_encounter"),
            F.sum(unknown_enc).alias("n_unknown_encounter"))
            .select(F.lit(name).alias("table_name"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("n_rows", "n_unknown_patient", "n_null_encounter",
                                "n_unknown_encounter")]))
    return union_all(frames)


# Day of an event, by extract.
EVENT_DAYS = {"encounters": "START", "conditions": "START", "medications": "START", "procedures": "START",
              "observations": "DATE", "devices": "START", "supplies": "DATE", "immunizations": "DATE",
              "allergies": "START", "careplans": "START", "imaging_studies": "DATE"}


def implausible_dates_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and patients per extract with events before birth or after death.

    Rows of one patient and day are folded before the join, so a patient with
    very many events stays cheap.
    """
    lives = tables["patients"].select("Id", "BIRTHDATE", "DEATHDATE").dropDuplicates(["Id"])
    frames = []
    for name, column in EVENT_DAYS.items():
        if name not in tables:
            continue
        days = tables[name].groupBy("PATIENT", F.to_date(column).alias("day")).agg(F.count("*").alias("n"))
        reasons = F.array(F.when(F.col("day") < F.col("BIRTHDATE"), "before_birth"),
                          F.when(F.col("day") > F.col("DEATHDATE"), "after_death"))
        frames.append(days.join(lives, days["PATIENT"] == lives["Id"])
                      .select("PATIENT", "n", F.explode(F.array_compact(reasons)).alias("reason"))
                      .groupBy("PATIENT", "reason").agg(F.sum("n").alias("n"))
                      .groupBy("reason").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_patients"))
                      .select(F.lit(name).alias("table_name"), "reason", "n_rows", "n_patients"))
    return union_all(frames)


STOP_CHECKED = ("encounters", "conditions", "medications", "procedures")


def _absent(df: DataFrame, col: str, known: DataFrame) -> DataFrame:
    """Distinct non-NULL values of ``df[col]`` that are no Id of ``known``."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.join(known.select(F.col("Id").alias(col)), col, "left_anti")


def _flagged(rows: DataFrame, found: Mapping[str, tuple[list[str], DataFrame]], materialise) -> DataFrame:
    """``rows`` with a flag per entry of ``found``: whether its table holds the row's values of the columns.

    Defects are few as a rule, so their tables are broadcast if they are small
    enough, and the rows stay where they are.
    """
    small = True
    for flag, (on, table) in found.items():
        if materialise is not None:
            table = materialise(table)
            bounded = table.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS
            table, small = F.broadcast(table) if bounded else table, small and bounded
        rows = rows.join(table.withColumn(flag, F.lit(True)), on, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
    return rows if small else materialise(rows)


def quarantine_table(name: str, base: DataFrame, patients: DataFrame, encounters: DataFrame | None,
                     materialise=None):
    """Clean rows, quarantined rows and reason counts of one extract.

    Rows without any defect pass straight on. Only the others are folded, each
    into one row with its multiplicity. ``materialise`` (for example a write to
    the work folder) may fix the tables of defects and the folded rows, so that
    the counts and both outputs read them once.
    """
    again = copies(base.select(*row_marks(base.columns))).where("_copies > 1").drop("_copies")
    found = {"_again": (["_a", "_b"], again)}
    checks = {}
    if name != "patients":
        found["_no_patient"] = ["PATIENT"], _absent(base, "PATIENT", patients)
        checks["unknown_patient"] = F.col("PATIENT").isNull() | F.col("_no_patient")
    if name not in ("patients", "encounters") and encounters is not None and "ENCOUNTER" in base.columns:
        found["_no_encounter"] = ["ENCOUNTER"], _absent(base, "ENCOUNTER", encounters)
        checks["unknown_encounter"] = F.col("_no_encounter")
    if name in STOP_CHECKED:
        checks["stop_before_start"] = F.coalesce(F.col("STOP") < F.col("START"), F.lit(False))
    any_defect = reduce(lambda x, y: x | y, checks.values(), F.lit(False))
    rows = _flagged(base.select("*", *row_marks(base.columns)), found, materialise)
    passed = rows.where(~any_defect & ~F.col("_again")).select(*base.columns)
    df = copies(rows.where(any_defect | F.col("_again")).drop("_a", "_b"))
    if materialise is not None:
        df = materialise(df)
    counts = [F.sum(F.when(c, F.col("_copies")).otherwise(0)).alias(r) for r, c in checks.items()]
    counts.append(F.sum(F.col("_copies") - 1).alias("repeated_row"))
    present = [*checks, "repeated_row"]
    stack = ", ".join(f"'{r}', CAST(`{r}` AS BIGINT)" for r in present)
    reason_counts = df.agg(*counts).selectExpr(
        f"'{name}' AS table_name", f"stack({len(present)}, {stack}) AS (reason, n_rows)")
    reasons = F.filter(F.array(*[F.when(c, F.lit(r)) for r, c in checks.items()],
                               F.when(F.col("_copies") > 1, F.lit("repeated_row"))),
                       lambda x: x.isNotNull())
    clean = passed.unionByName(df.where(~any_defect).select(*base.columns))
    # Of a row whose only defect is its repetition, one copy has passed on.
    held = F.when(any_defect, F.col("_copies")).otherwise(F.col("_copies") - 1)
    quarantined = (df.withColumn("reasons", reasons).where(F.size("reasons") > 0)
                   .select(*base.columns, "reasons", held.cast("long").alias("n_rows")))
    return clean, quarantined, reason_counts.where(F.col("n_rows") > 0)


def quarantine(tables: Mapping[str, DataFrame],
               names: Sequence[str] = ("patients", "encounters", "conditions", "medications",
                                       "procedures", "observations")):
    """Split extracts into clean rows and quarantined rows with reasons.

    Returns (clean, quarantined, counts). ``clean[name]`` keeps one copy of
    each row that has no other defect. ``quarantined[name]`` holds each
    distinct defective row once, with ``reasons`` (array) and ``n_rows``
    (the copies set aside, so clean and quarantined rows add up to the input).
    ``counts`` has (table_name, reason, n_rows) for every reason with rows;
    a row with several reasons counts under each.
    """
    clean, quarantined, frames = {}, {}, []
    for name in names:
        if name not in tables:
            continue
        clean[name], quarantined[name], c = quarantine_table(
            name, tables[name], tables["patients"], tables.get("encounters"))
        frames.append(c)
    return clean, quarantined, union_all(frames)


def _code_counts(df: DataFrame, col: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("source_code")).agg(F.count(F.lit(1)).cast("long").alias("n_rows")))


def lookup_source_codes(tables: Mapping[str, DataFrame], concept: DataFrame,
                        sources: Sequence[tuple[str, str, str, str]] = CODE_SOURCES) -> DataFrame:
    """Every distinct source code per extract with its standard concept and rows."""
    maps = standard_code_maps(concept, {v for *_, v in sources})
    frames = []
    for name, table, col, vocab in sources:
        counts = _code_counts(tables[table], col)
        m = bounded_broadcast(maps.where(F.col("vocabulary_id") == vocab)
                              .select(F.col("concept_code").alias("source_code"), "concept_id"))
        frames.append(counts.join(m, "source_code", "left").select(
            F.lit(name).alias("table_name"), F.lit(vocab).alias("vocabulary_id"), "source_code",
            F.coalesce("concept_id", F.lit(0)).cast("long").alias("concept_id"), "n_rows"))
    return union_all(frames)


def mapping_coverage_report(tables: Mapping[str, DataFrame], concept: DataFrame,
                            sources: Sequence[tuple[str, str, str, str]] = MAIN_CODE_SOURCES) -> DataFrame:
    """Share of each extract's rows whose code has a standard concept."""
    codes = lookup_source_codes(tables, concept, sources)
    return (codes.groupBy("table_name")
            .agg(F.sum("n_rows").cast("long").alias("n_rows"),
                 F.sum(F.when(F.col("concept_id") != 0, F.col("n_rows")).otherwise(0)).cast("long")
                 .alias("n_mapped"))
            .withColumn("share_mapped", F.try_divide(F.col("n_mapped").cast("double"),
                                                     F.col("n_rows").cast("double"))))


def coverage_with_empty(report: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add zero rows for tables without any code (n_rows 0, share NULL)."""
    spark = report.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], "table_name string")
    return (all_names.join(report, "table_name", "left")
            .select("table_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("n_mapped", F.lit(0)).cast("long").alias("n_mapped"), "share_mapped"))


def top_k_per_group(df: DataFrame, group_col: str, order: Sequence, k: int, rank_col: str = "rank",
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows per group by ``order`` (ties broken by the order columns).

    Rows are first ranked within (group, hash bucket) and cut to ``k`` there,
    so the final per-group ranking sees at most ``buckets * k`` rows, however
    large a group is.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    local = Window.partitionBy(group_col, "_bucket").orderBy(*order)
    cut = (df.withColumn("_bucket", bucket).withColumn("_local", F.row_number().over(local))
           .where(F.col("_local") <= k).drop("_bucket", "_local"))
    final = Window.partitionBy(group_col).orderBy(*order)
    return cut.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def unmapped_source_codes(tables: Mapping[str, DataFrame], concept: DataFrame, k: int = 20,
                          sources: Sequence[tuple[str, str, str, str]] = MAIN_CODE_SOURCES) -> DataFrame:
    """The ``k`` most frequent codes per extract without a standard concept.

    Codes are counted first (one row per distinct unmapped code), then
    ranked by a two-level top-k.
    """
    codes = lookup_source_codes(tables, concept, sources).where(F.col("concept_id") == 0) \
        .select("table_name", "source_code", "n_rows")
    ranked = top_k_per_group(codes, "table_name", [F.desc("n_rows"), F.asc("source_code")], k)
    return ranked.select("table_name", "source_code", "n_rows", F.col("rank").cast("int"))


def vocabulary_integrity_check(concept: DataFrame, relationship: DataFrame,
                               ancestor: DataFrame) -> DataFrame:
    """Counts of vocabulary defects that change mapping results."""
    standard = concept.where(F.col("standard_concept") == "S")
    dup = (standard.groupBy("vocabulary_id", "concept_code").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= 2).agg(F.count(F.lit(1)).alias("n")))
    selves = ancestor.where(F.col("ancestor_concept_id") == F.col("descendant_concept_id")) \
        .select(F.col("ancestor_concept_id").alias("concept_id")).distinct()
    missing_self = standard.select("concept_id").join(selves, "concept_id", "left_anti") \
        .agg(F.count(F.lit(1)).alias("n"))
    std_ids = standard.select(F.col("concept_id").alias("concept_id_2")).distinct()
    nonstd = (relationship.where(F.col("relationship_id") == "Maps to")
              .join(std_ids, "concept_id_2", "left_anti").agg(F.count(F.lit(1)).alias("n")))
    c = concept.agg(
        F.sum(F.when(~(is_valid_yyyymmdd("valid_start_date") & is_valid_yyyymmdd("valid_end_date")), 1)
              .otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("concept_name").isNull() | (F.col("concept_name") == ""), 1)
              .otherwise(0)).alias("empty"))
    parts = [dup.select(F.lit("duplicate_standard_code").alias("check"), "n"),
             missing_self.select(F.lit("missing_self_ancestor").alias("check"), "n"),
             nonstd.select(F.lit("maps_to_nonstandard").alias("check"), "n"),
             c.select(F.lit("bad_valid_date").alias("check"), F.col("bad").alias("n")),
             c.select(F.lit("empty_name").alias("check"), F.col("empty").alias("n"))]
    return union_all(parts).select("check", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def measurement_value_summary(measurements: DataFrame) -> DataFrame:
    """Counts, numeric share and range per (measurement concept, unit)."""
    v = F.col("value_as_number")
    return (measurements.groupBy("measurement_concept_id", "unit_concept_id")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                 F.count(v).cast("long").alias("n_numeric"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value"),
                 F.avg(v).alias("mean_value")))


def concept_record_counts(mapped: Mapping[str, tuple[DataFrame, str]], approx_rsd: float | None = None) -> DataFrame:
    """Records and distinct persons per mapped table and main concept.

    ``mapped`` maps a table name to (rows, concept column). With
    ``approx_rsd`` the person count is a HyperLogLog++ estimate with that
    relative standard deviation, computed with partial aggregation.
    """
    frames = []
    for name, (rows, col) in mapped.items():
        persons = (F.approx_count_distinct("person_id", approx_rsd).cast("double").alias("n_persons_estimate")
                   if approx_rsd else F.count_distinct("person_id").cast("long").alias("n_persons"))
        frames.append(rows.groupBy(F.col(col).cast("long").alias("concept_id"))
                      .agg(F.count(F.lit(1)).cast("long").alias("n_records"), persons)
                      .select(F.lit(name).alias("table_name"), "*"))
    return union_all(frames)


def check_load(n_patients_rows: int, n_person_rows: int, spark) -> DataFrame:
    """Load gate status rows: empty patients is fatal, empty person a warning."""
    return spark.createDataFrame(
        [("patients_not_empty", "fatal", n_patients_rows > 0),
         ("person_not_empty", "warning", n_person_rows > 0)],
        "check string, level string, passed boolean")
