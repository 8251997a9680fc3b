"""Standard concepts with similar names for source codes that map to none.

Names are compared by their runs of three characters, rare runs weighing
more. Comparing every code with every concept is avoided by an index from
runs to concepts: names that are similar to some degree must share one of
the rarest runs, so common runs need no look-up until rare ones have failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions.joins import bounded_broadcast
from cohortlake.session import new_work_dir
from cohortlake.sources import sinks

PART_LENGTH = 3
SUGGESTIONS = 5
# Codes without enough candidates this similar go on to the next level; the last one finds all.
LEVELS = (0.5, 0.2, 0.0)
# Similarities that differ by rounding only count as equal.
DIGITS = 12


def unmapped_codes(src, tables: dict[str, str]) -> DataFrame:
    """(table_name, vocabulary_id, source_code, source_name) of codes without a standard concept.

    ``tables`` gives each extract's vocabulary. Of several descriptions the first counts.
    """
    found = None
    for table, vocabulary in tables.items():
        known = src.code_map(vocabulary).select(F.col("concept_code").alias("CODE"))
        names = src[table].groupBy("CODE").agg(F.min("DESCRIPTION").alias("source_name"))
        part = names.join(known, "CODE", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(vocabulary).alias("vocabulary_id"),
            F.col("CODE").alias("source_code"), "source_name")
        found = part if found is None else found.unionByName(part)
    return found


def name_parts(name: str) -> Column:
    """Distinct runs of three characters; a shorter name is one part, an empty or missing one has none."""
    text = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - PART_LENGTH + 1),
                       lambda i: F.substring(text, i, F.lit(PART_LENGTH)))
    return F.when(F.length(text) >= PART_LENGTH, F.array_distinct(runs)).when(F.length(text) > 0, F.array(text))


def _total(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part["weight"])


def suggest_mappings(codes: DataFrame, concept: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` standard concepts of each code's vocabulary whose names are most similar to its own.

    ``codes`` is as from ``unmapped_codes``. Similarity is the weight of the
    shared parts over that of the parts in either name; a part of n among N
    concepts weighs ln((N + 1) / n). Ties go to the smaller concept_id. Codes
    without a name, or similar to nothing, have no rows.
    """
    out = new_work_dir(concept.sparkSession, "mapping-suggestions")
    key = ["table_name", "source_code"]
    named = concept.where("standard_concept = 'S'").select(
        "vocabulary_id", F.col("concept_id").cast("long"), name_parts("concept_name").alias("parts")).where("parts IS NOT NULL")
    index = sinks.write_and_read(named.select("vocabulary_id", "concept_id", F.explode("parts").alias("part")), f"{out}/index")
    sizes = bounded_broadcast(named.groupBy("vocabulary_id").agg(F.count("*").alias("size")))
    counts = index.groupBy("vocabulary_id", "part").agg(F.count("*").alias("n"))

    def weighed(rows: DataFrame, ids: list[str]) -> DataFrame:
        """One row per name with its parts, rarest first."""
        weight = F.log((F.col("size") + 1) / F.coalesce("n", F.lit(1)))
        parts = F.sort_array(F.collect_list(F.struct(weight.alias("weight"), "part")), asc=False)
        return (rows.join(counts, ["vocabulary_id", "part"], "left").join(sizes, "vocabulary_id")
                .groupBy("vocabulary_id", *ids).agg(parts.alias("parts")).withColumn("total", _total(F.col("parts"))))

    concepts = sinks.write_and_read(weighed(index, ["concept_id"]).select(
        "concept_id", F.col("parts.part").alias("concept_parts"), F.col("total").alias("concept_total")), f"{out}/concepts")
    waiting = sinks.write_and_read(weighed(codes.select(
        "vocabulary_id", *key, "source_name", F.explode(name_parts("source_name")).alias("part")),
        [*key, "source_name"]), f"{out}/codes")
    done = []
    for i, level in enumerate(LEVELS):
        # A name this similar shares at least `level` of the weight, so it has one of the parts before the rest weighs less.
        needed = F.filter("parts", lambda part, at: _total(F.slice("parts", at + 1, F.size("parts"))) >= F.col("total") * level - 1e-9)
        pairs = (waiting.select("vocabulary_id", *key, F.explode(needed["part"]).alias("part"))
                 .join(index, ["vocabulary_id", "part"]).select(*key, "concept_id").distinct())
        shared = _total(F.filter("parts", lambda part: F.array_contains("concept_parts", part["part"])))
        scored = pairs.join(waiting, key).join(concepts, "concept_id").withColumn("shared", shared).withColumn(
            "similarity", F.col("shared") / (F.col("total") + F.col("concept_total") - F.col("shared")))
        order = Window.partitionBy(*key).orderBy(F.round("similarity", DIGITS).desc(), "concept_id")
        best = sinks.write_and_read(
            scored.where((F.col("similarity") > 0) & (F.col("similarity") >= level))
            .select(*key, "source_name", "concept_id", "similarity", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k), f"{out}/best-{i}")
        if level > 0:
            settled = best.where(F.col("rank") == k).select(*key)
            done.append(best.join(settled, key, "left_semi"))
            waiting = sinks.write_and_read(waiting.join(settled, key, "left_anti"), f"{out}/waiting-{i}")
        else:
            done.append(best)
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.select("table_name", "source_code", "source_name", "concept_id", "similarity", "rank")
