"""Vocabulary operators: code lookup, hierarchy expansion and mapping tables.

A code is ``(vocabulary_id, concept_code)``. Lookups resolve it to the
smallest standard concept id with that code, so doubled standard codes in a
delivery never multiply fact rows. Vocabulary slices and concept sets are
small next to the facts; they are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.joins import bounded_broadcast

UNMAPPED = 0

# Study agents by class: the conventional disease-modifying drugs and the
# biologics whose first use the treatment analyses report.
DEFAULT_AGENTS: dict[str, tuple[str, ...]] = {
    "DMARD": ("methotrexate", "hydroxychloroquine", "sulfasalazine", "leflunomide"),
    "biologic": ("adalimumab", "etanercept", "infliximab", "rituximab", "tocilizumab",
                 "abatacept"),
}


def standard_code_map(concept: DataFrame, vocabulary_id: str) -> DataFrame:
    """(concept_code, concept_id): smallest standard id per code of one vocabulary."""
    return (concept.where((F.col("standard_concept") == "S")
                          & (F.col("vocabulary_id") == vocabulary_id))
            .groupBy("concept_code").agg(F.min("concept_id").alias("concept_id")))


def standard_code_maps(concept: DataFrame, vocabularies: Iterable[str]) -> DataFrame:
    """(vocabulary_id, concept_code, concept_id) for several vocabularies at once."""
    return (concept.where((F.col("standard_concept") == "S")
                          & F.col("vocabulary_id").isin(list(vocabularies)))
            .groupBy("vocabulary_id", "concept_code")
            .agg(F.min("concept_id").alias("concept_id")))


def lookup_concept(df: DataFrame, code_col: str, code_map: DataFrame, out_col: str,
                   unmapped: int | None = UNMAPPED, cast: str = "int",
                   size_checked: bool = False) -> DataFrame:
    """Add ``out_col``: the concept of ``df[code_col]`` in ``code_map``.

    ``code_map`` is (concept_code, concept_id) with one row per code. Codes
    match exactly (case and spaces count). No match gives ``unmapped``.
    With ``size_checked`` the map already carries its broadcast decision.
    """
    alias = f"_{out_col}_code"
    m = code_map.select(F.col("concept_code").alias(alias), F.col("concept_id").alias(f"_{out_col}_id"))
    if not size_checked:
        m = bounded_broadcast(m)
    joined = df.join(m, df[code_col] == m[alias], "left")
    value = F.col(f"_{out_col}_id")
    if unmapped is not None:
        value = F.coalesce(value, F.lit(unmapped))
    return joined.withColumn(out_col, value.cast(cast)).drop(alias, f"_{out_col}_id")


def resolve_codes(concept: DataFrame, codes: DataFrame) -> DataFrame:
    """Resolve a code list (vocabulary_id, code, ...) to one standard id per code.

    Adds ``concept_id``: the smallest standard id with that vocabulary and
    code, NULL when there is none. Every input row is kept.
    """
    wanted = F.broadcast(codes.select(F.col("vocabulary_id").alias("_v"), F.col("code").alias("_c"))
                         .distinct())
    candidates = concept.where(F.col("standard_concept") == "S") \
        .join(wanted, (F.col("vocabulary_id") == F.col("_v")) & (F.col("concept_code") == F.col("_c")))
    ids = candidates.groupBy("_v", "_c").agg(F.min("concept_id").alias("concept_id"))
    return (codes.join(ids, (codes["vocabulary_id"] == ids["_v"]) & (codes["code"] == ids["_c"]), "left")
            .drop("_v", "_c"))


def code_list(spark, entries: Sequence[tuple]) -> DataFrame:
    """A code list as a DataFrame of (vocabulary_id, code[, label])."""
    if entries and len(entries[0]) == 3:
        return spark.createDataFrame(list(entries), "vocabulary_id string, code string, label string")
    return spark.createDataFrame(list(entries), "vocabulary_id string, code string")


def resolve_one(concept: DataFrame, vocabulary_id: str, code: str) -> int | None:
    """Standard id of one code, or None; a single scalar reaches the driver."""
    row = (concept.where((F.col("standard_concept") == "S")
                         & (F.col("vocabulary_id") == vocabulary_id)
                         & (F.col("concept_code") == code))
           .agg(F.min("concept_id")).first())
    return None if row is None else row[0]


def resolve_ingredients(concept: DataFrame,
                        agents: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """(concept_id, ingredient, drug_class) of the named agents.

    Standard RxNorm concepts of class Ingredient whose lower-cased name equals
    an agent name; white space is significant.
    """
    agents = agents or DEFAULT_AGENTS
    pairs = [(name, cls) for cls, names in agents.items() for name in names]
    spark = concept.sparkSession
    wanted = spark.createDataFrame(pairs, "ingredient string, drug_class string")
    candidates = concept.where((F.col("vocabulary_id") == "RxNorm")
                               & (F.col("concept_class_id") == "Ingredient")
                               & (F.col("standard_concept") == "S"))
    return (candidates.join(F.broadcast(wanted),
                            F.lower(candidates["concept_name"]) == wanted["ingredient"])
            .select("concept_id", "ingredient", "drug_class"))


def expand_descendants(ancestor: DataFrame, roots: DataFrame, root_col: str = "concept_id") -> DataFrame:
    """Roots joined to all their descendants in the precomputed closure.

    Adds ``descendant_concept_id``; a root reaches itself only through its
    self row. Distinct per (root row, descendant).
    """
    r = bounded_broadcast(roots.where(F.col(root_col).isNotNull()))
    edges = ancestor.select("ancestor_concept_id", "descendant_concept_id")
    return (r.join(edges, r[root_col] == edges["ancestor_concept_id"])
            .drop("ancestor_concept_id").distinct())


def codes_of_concepts(code_map: DataFrame, concepts: DataFrame, concept_col: str) -> DataFrame:
    """Source codes whose looked-up concept lies in ``concepts``.

    Turns a concept set into the code set a fact table can be filtered by
    before any shuffle, keeping the other columns of ``concepts``.
    """
    m = code_map.select(F.col("concept_code").alias("code"), F.col("concept_id").alias("_cid"))
    return (concepts.join(m, concepts[concept_col] == m["_cid"]).drop("_cid"))


def follow_maps_to(concept: DataFrame, relationship: DataFrame, codes: DataFrame,
                   code_col: str, vocabulary_id: str = "Visit") -> DataFrame:
    """One 'Maps to' hop for each code, falling back to the concept itself.

    Returns (code, source_concept_id, target_concept_id). No source concept:
    both 0. A source without a 'Maps to' edge: both the source. Otherwise one
    row per edge (validity ignored), the target when standard, else 0.
    """
    source = standard_code_map(concept, vocabulary_id)
    distinct_codes = codes.select(F.col(code_col).alias("code")).where(F.col("code").isNotNull()).distinct()
    with_source = (distinct_codes.join(bounded_broadcast(source.withColumnRenamed("concept_code", "code")),
                                       "code", "left")
                   .withColumnRenamed("concept_id", "source_concept_id"))
    edges = (relationship.where(F.col("relationship_id") == "Maps to")
             .select(F.col("concept_id_1").alias("_src"), F.col("concept_id_2").alias("_dst")))
    standard_ids = (concept.where(F.col("standard_concept") == "S")
                    .select(F.col("concept_id").alias("_std")).distinct())
    hop = (with_source.join(edges, with_source["source_concept_id"] == edges["_src"], "left")
           .join(standard_ids, F.col("_dst") == F.col("_std"), "left"))
    target = (F.when(F.col("source_concept_id").isNull(), F.lit(0))
              .when(F.col("_src").isNull(), F.col("source_concept_id"))
              .when(F.col("_std").isNotNull(), F.col("_dst"))
              .otherwise(F.lit(0)))
    return hop.select("code",
                      F.coalesce("source_concept_id", F.lit(0)).cast("long").alias("source_concept_id"),
                      target.cast("long").alias("target_concept_id"))


def source_to_standard_map(concept: DataFrame, relationship: DataFrame,
                           local_map: DataFrame | None = None) -> DataFrame:
    """Every code to its valid standard targets through 'Maps to' links.

    An optional ``local_map`` with the same columns adds site-specific rows.
    """
    src = concept.select(F.col("concept_id").alias("source_concept_id"),
                         F.col("concept_code").alias("source_code"),
                         F.col("vocabulary_id").alias("source_vocabulary_id"))
    tgt = (concept.where((F.col("standard_concept") == "S") & F.col("invalid_reason").isNull())
           .select(F.col("concept_id").alias("target_concept_id"),
                   F.col("vocabulary_id").alias("target_vocabulary_id")))
    edges = (relationship.where((F.col("relationship_id") == "Maps to")
                                & F.col("invalid_reason").isNull())
             .select(F.col("concept_id_1").alias("source_concept_id"),
                     F.col("concept_id_2").alias("target_concept_id")))
    out = (edges.join(src, "source_concept_id").join(tgt, "target_concept_id")
           .select("source_code", "source_vocabulary_id", "source_concept_id",
                   "target_concept_id", "target_vocabulary_id"))
    if local_map is not None:
        out = out.unionByName(local_map.select(*out.columns))
    return out.distinct()


def source_to_source_map(concept: DataFrame) -> DataFrame:
    """Every code to its own concept, standard or not."""
    return concept.select(F.col("concept_code").alias("source_code"),
                          F.col("vocabulary_id").alias("source_vocabulary_id"),
                          F.col("concept_id").alias("source_concept_id"),
                          "standard_concept")


def hierarchy_links(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Distinct (child, parent) of valid 'Is a' links between standard concepts."""
    standard = bounded_broadcast(concept.where(F.col("standard_concept") == "S").select("concept_id").distinct())
    return (relationship.where((F.col("relationship_id") == "Is a") & F.col("invalid_reason").isNull())
            .select(F.col("concept_id_1").cast("long").alias("child"), F.col("concept_id_2").cast("long").alias("parent"))
            .join(standard.withColumnRenamed("concept_id", "child"), "child", "left_semi")
            .join(standard.withColumnRenamed("concept_id", "parent"), "parent", "left_semi")
            .distinct())


def ancestor_closure(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Hierarchy closure with separation levels from direct 'Is a' links.

    Edges are valid 'Is a' links between standard concepts. Paths are
    extended one level per step by a join of the current frontier with the
    edges; each level keeps the distinct (ancestor, descendant) pairs joined
    by a path of exactly that length, so work grows with the closure times
    the depth, not with the number of paths. The loop ends when no path gets
    longer, whatever the depth. A concept that is its own ancestor lies on a
    cycle, and such a delivery is rejected.
    """
    standard = concept.where(F.col("standard_concept") == "S").select("concept_id").distinct()
    edges = hierarchy_links(concept, relationship).checkpoint(eager=True)
    # frontier: distinct (ancestor, descendant) pairs joined by a path of exactly `level` edges
    frontier = edges.select(F.col("parent").alias("ancestor_concept_id"),
                            F.col("child").alias("descendant_concept_id")).distinct().checkpoint(eager=True)
    levels = [frontier.withColumn("lvl", F.lit(1))]
    level = 1
    while True:
        if not frontier.where("ancestor_concept_id = descendant_concept_id").isEmpty():
            raise ValueError(f"'Is a' links form a cycle of {level} concepts or fewer")
        nxt = (frontier.join(edges, frontier["ancestor_concept_id"] == edges["child"])
               .select(F.col("parent").alias("ancestor_concept_id"), "descendant_concept_id")
               .distinct()).checkpoint(eager=True)
        if nxt.isEmpty():
            break
        level += 1
        levels.append(nxt.withColumn("lvl", F.lit(level)))
        frontier = nxt
    acc = levels[0]
    for extra in levels[1:]:
        acc = acc.unionByName(extra)
    closure = (acc.groupBy("ancestor_concept_id", "descendant_concept_id")
               .agg(F.min("lvl").alias("min_levels_of_separation"),
                    F.max("lvl").alias("max_levels_of_separation")))
    selves = standard.select(F.col("concept_id").alias("ancestor_concept_id"),
                             F.col("concept_id").alias("descendant_concept_id"),
                             F.lit(0).alias("min_levels_of_separation"),
                             F.lit(0).alias("max_levels_of_separation"))
    return (closure.unionByName(selves)
            .select(F.col("ancestor_concept_id").cast("long"),
                    F.col("descendant_concept_id").cast("long"),
                    F.col("min_levels_of_separation").cast("int"),
                    F.col("max_levels_of_separation").cast("int")))
