"""A stored nine-table model that takes later deliveries of the extracts.

A delivery holds all current rows of every patient it names, and may withdraw
patients. Applying it replaces the rows of these patients and leaves those of
all others alone: tables are stored in buckets of persons, and only buckets
with a named patient are written anew.

Keys are stored for good. A patient or encounter that was ever delivered keeps
its id, also while it is withdrawn, and a record that arrives unchanged keeps
its row id. No id is used twice.

An event may refer to an encounter of another patient. When such an encounter
comes or goes with its own patient, the event's visit is corrected too. Events
remember the encounter they name unless it is their own patient's.

A load that stops halfway leaves the model as it was, and the same delivery can
be applied again (see ``cohortlake.sources.buckets``).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions.joins import bounded_broadcast
from cohortlake.functions.values import row_marks
from cohortlake.operators import cdm, keys
from cohortlake.operators.cdm import CdmSource
from cohortlake.schemas import EXTRACT_SCHEMAS
from cohortlake.session import new_work_dir
from cohortlake.sources import sinks
from cohortlake.sources.buckets import BucketStore, State

# Tables with one row per person or visit, and those with row ids of their own.
KEYED = {"person": cdm.person, "observation_period": cdm.observation_period, "visit_occurrence": cdm.visit_occurrence,
         "death": cdm.death}
EVENTS = {"condition_occurrence": cdm.condition_rows, "drug_exposure": cdm.drug_rows, "measurement": cdm.measurement_rows,
          "procedure_occurrence": cdm.procedure_rows, "observation": cdm.observation_rows}
MODEL_TABLES = ("person", "observation_period", "visit_occurrence", "condition_occurrence", "drug_exposure",
                "measurement", "procedure_occurrence", "observation", "death")
EXTRACTS = ("patients", "encounters", "conditions", "medications", "procedures", "observations")
# The encounters that now exist, with their patients; key registries only grow.
ENCOUNTERS, PERSON_KEYS, VISIT_KEYS = "current_encounters", "person_keys", "visit_keys"
NAMED_ENCOUNTER = "other_encounter"
PARALLEL_WRITES = 4


class StoredModel:
    """The model below ``folder``; ``vocabulary`` holds concept and concept_relationship.

    ``buckets`` is the number of parts that each table is stored in; it must
    stay the same for one folder. Size it so that a bucket of the largest
    table fits a task.
    """

    def __init__(self, spark: SparkSession, folder: str, vocabulary: Mapping[str, DataFrame], buckets: int = 16):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.vocabulary = {name: vocabulary[name] for name in ("concept", "concept_relationship")}
        self.store = BucketStore(spark, folder, buckets)

    # -- stored tables -----------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """A model table as it stands after the deliveries applied so far."""
        rows = self.store.rows(name)
        if name not in MODEL_TABLES or rows is None:
            raise ValueError(f"no model table {name}")
        return rows.drop(NAMED_ENCOUNTER)

    def _staged(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` computed once, for several later steps."""
        return sinks.write_and_read(rows, f"{self.work}/{name}")

    def _write(self, state: State, name: str, key: str, rows: DataFrame, replaced: set[int],
               kept: DataFrame | None = None) -> None:
        written = self.store.replace(state, name, key, rows, replaced, kept)
        if name in EVENTS:
            top = written.agg(F.max(f"{name}_id")).first()[0] or 0
            state.last[f"{name}_id"] = max(top, state.last.get(f"{name}_id", 0))

    # -- keys ----------------------------------------------------------------------

    def _keyed(self, state: State, registry: str, delivered: DataFrame, id_col: str) -> DataFrame:
        """One row per delivered Id with its stored or new id; new keys join the registry."""
        known = self.store.rows(registry)
        if known is None:
            known = self.spark.createDataFrame([], f"Id string, {id_col} long")
        top = state.last.get(id_col, 0)
        added = keys.new_keys(known, delivered, "Id", id_col, top)
        folder = f"{self.folder}/{registry}/{uuid.uuid4().hex}"
        part = sum(table == registry for table, _ in state.folders)
        written = sinks.write_and_read(added, f"{folder}/bucket={part}")
        state.schemas[registry], state.folders[registry, part] = f"Id string, {id_col} long", folder
        state.last[id_col] = top + written.count()
        both = known.unionByName(written.select("Id", id_col))
        return self._staged(delivered.where("Id IS NOT NULL").dropDuplicates(["Id"]).join(both, "Id"), registry)

    def _with_row_ids(self, state: State, rows: DataFrame, before: DataFrame | None, id_col: str) -> DataFrame:
        """``rows`` with row ids: those of equal rows ``before``, else new ones above the last.

        Equal rows are counted off against each other, so repeats keep an id
        each. New ids ascend with gaps.
        """
        columns = rows.columns
        marks = row_marks([c for c in columns if c not in ("visit_occurrence_id", NAMED_ENCOUNTER)])
        matched = rows.withColumn("_old", F.lit(None).cast("long"))
        if before is not None:
            # Old and new rows of equal marks meet once and are counted off there.
            old = before.select(F.col(id_col).alias("_old"), *marks, F.lit(False).alias("_new"))
            both = matched.select("*", *marks, F.lit(True).alias("_new")).unionByName(old, allowMissingColumns=True)
            turn = Window.partitionBy("_a", "_b").orderBy("_new", "_old", "visit_occurrence_id", NAMED_ENCOUNTER)
            earlier = F.sum(F.when(~F.col("_new"), 1).otherwise(0)).over(turn.rowsBetween(Window.unboundedPreceding, 0))
            both = both.withColumn("_copy", F.row_number().over(turn) - F.when(F.col("_new"), earlier).otherwise(0))
            pair = Window.partitionBy("_a", "_b", "_copy")
            matched = both.withColumn("_old", F.max("_old").over(pair)).where("_new").select(*columns, "_old")
        matched = self._staged(matched, id_col)
        new = F.monotonically_increasing_id() + F.lit(state.last.get(id_col, 0) + 1)
        return matched.select(F.coalesce("_old", new).alias(id_col), *[c for c in matched.columns if c != "_old"])

    # -- deliveries ------------------------------------------------------------------

    def apply(self, delivery: str, extracts: Mapping[str, DataFrame], withdrawn: DataFrame | None = None) -> bool:
        """Apply a delivery once; False, and no change, if one of this name was applied before.

        ``extracts`` holds the six extracts, each with all current rows of
        every patient named in any of them; missing extracts count as empty.
        ``withdrawn`` lists patients (column Id) to remove with all their rows.
        """
        if delivery in self.store.state.applied:
            return False
        self.work = new_work_dir(self.spark, "delivery")
        state = self.store.change()
        tables = {n: extracts[n] if n in extracts else self.spark.createDataFrame([], EXTRACT_SCHEMAS[n]).limit(0) for n in EXTRACTS}
        named = tables["patients"].select("Id")
        for name in EXTRACTS[1:]:
            named = named.union(tables[name].select("PATIENT").distinct())
        if withdrawn is not None:
            named = named.union(withdrawn.select("Id"))
        named = self._staged(named.where("Id IS NOT NULL").distinct(), "named")

        src = CdmSource(tables | self.vocabulary)
        src.person_rows = self._keyed(state, PERSON_KEYS, tables["patients"], "person_id")
        src.visit_rows = self._keyed(
            state, VISIT_KEYS, tables["encounters"].select("Id", "PATIENT", "CODE", "START", "STOP"), "visit_occurrence_id")
        changed = self._replace_encounters(state, src, named)
        src.vocabulary_sizes
        known = self.store.rows(PERSON_KEYS)
        persons = src.person_rows.select("person_id")
        if known is not None:
            persons = persons.union(known.join(named, "Id", "left_semi").select("person_id")).distinct()
        persons = bounded_broadcast(self._staged(persons, "persons"))
        buckets = self.store.buckets_of(persons, "person_id")

        def replace(name: str) -> None:
            if name in KEYED:
                stored = self.store.rows(name, buckets)
                kept = None if stored is None else stored.join(persons, "person_id", "left_anti")
                self._write(state, name, "person_id", KEYED[name](src), buckets, kept)
            else:
                self._replace_events(state, name, src, persons, buckets, changed)

        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            list(pool.map(replace, MODEL_TABLES))
        state.applied.add(delivery)
        self.store.commit(state)
        return True

    def _replace_encounters(self, state: State, src: CdmSource, named: DataFrame) -> DataFrame:
        """Store the current encounters; return (Id, visit) of those that came or went, NULL when gone.

        Sets the encounters that events may link to: new ones and those of unnamed patients.
        """
        now = src.visit_rows.select("Id", "PATIENT", "visit_occurrence_id")
        buckets = self.store.buckets_of(named, "Id")
        stored = self.store.rows(ENCOUNTERS, buckets)
        if stored is None:
            others, before = None, now.limit(0)
        else:
            owner = bounded_broadcast(named.withColumnRenamed("Id", "PATIENT"))
            others, before = stored.join(owner, "PATIENT", "left_anti"), stored.join(owner, "PATIENT", "left_semi")
        gone = before.join(now, "Id", "left_anti").select("Id", F.lit(None).cast("long").alias("_visit"))
        came = now.join(before, "Id", "left_anti").select("Id", F.col("visit_occurrence_id").alias("_visit"))
        changed = self._staged(gone.union(came), "changed")
        self._write(state, ENCOUNTERS, "PATIENT", now, buckets, others)
        src.visit_map = self.store.rows(ENCOUNTERS, state=state).select(
            F.col("Id").alias("_vid_key"), "visit_occurrence_id", F.xxhash64("PATIENT").alias("_owner"))
        return changed

    def _replace_events(self, state: State, name: str, src: CdmSource, persons: DataFrame, buckets: set[int],
                        changed: DataFrame) -> None:
        id_col = f"{name}_id"
        foreign = F.when(~F.coalesce(F.col("_owner") == F.xxhash64("PATIENT"), F.lit(False)), F.col("ENCOUNTER"))
        rows = (EVENTS[name](src, keep=("PATIENT", "ENCOUNTER", "_owner")).withColumn(NAMED_ENCOUNTER, foreign)
                .drop("PATIENT", "ENCOUNTER", "_owner"))
        everything = self.store.rows(name)
        if everything is None:  # the first delivery
            self._write(state, name, "person_id", self._with_row_ids(state, rows, None, id_col), buckets)
            return
        linked = everything.where(F.col(NAMED_ENCOUNTER).isNotNull()).join(
            changed, F.col(NAMED_ENCOUNTER) == changed["Id"], "left_semi")
        buckets = buckets | self.store.buckets_of(linked, "person_id")
        stored = self.store.rows(name, buckets)
        rows = self._with_row_ids(state, rows, stored.join(persons, "person_id", "left_semi"), id_col)
        others = stored.join(persons, "person_id", "left_anti")
        foreign = others.where(F.col(NAMED_ENCOUNTER).isNotNull()).join(
            changed.withColumnRenamed("Id", NAMED_ENCOUNTER).withColumn("_found", F.lit(True)), NAMED_ENCOUNTER, "left")
        visit = F.when(F.col("_found"), F.col("_visit")).otherwise(F.col("visit_occurrence_id"))
        foreign = foreign.withColumn("visit_occurrence_id", visit).select(*stored.columns)
        others = others.where(F.col(NAMED_ENCOUNTER).isNull()).unionByName(foreign)
        self._write(state, name, "person_id", rows, buckets, others)

    def counts(self) -> DataFrame:
        """Rows and distinct persons of every model table."""
        def count(name: str) -> tuple:
            return (name, *self.table(name).agg(F.count("*"), F.count_distinct("person_id")).first())

        with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
            rows = list(pool.map(count, MODEL_TABLES))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, n_persons bigint")
