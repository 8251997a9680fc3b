"""A stored concept hierarchy that follows new vocabulary releases.

A release changes few links, so only concepts at or below a changed link are
worked out again, and only the parts of the stored table that hold them are
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.operators.vocabulary import ancestor_closure, hierarchy_links
from cohortlake.session import checkpoint_root, new_work_dir
from cohortlake.sources import sinks
from cohortlake.sources.buckets import BucketStore

BUCKETS = 64
PAIR = ["ancestor_concept_id", "descendant_concept_id"]
LEVELS = ["min_levels_of_separation", "max_levels_of_separation"]


class StoredHierarchy:
    """The closure of 'Is a' links below ``folder``, with the links it was made from."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.store = BucketStore(spark, folder, buckets)

    def closure(self) -> DataFrame:
        """Pairs of ancestor and descendant with their levels, as ``ancestor_closure`` returns them."""
        return self.store.rows("closure")

    def create(self, concept: DataFrame, relationship: DataFrame) -> None:
        """Store the hierarchy of a first release, replacing any other."""
        change, every = self.store.change(), set(range(self.store.buckets))
        self.store.replace(change, "links", "child", hierarchy_links(concept, relationship), every)
        self.store.replace(change, "closure", PAIR[1], ancestor_closure(concept, relationship), every)
        self.store.commit(change)

    def update(self, concept: DataFrame, relationship: DataFrame) -> DataFrame:
        """Bring the hierarchy up to a release, given whole, and list the pairs that differ.

        ``change`` is 'added', 'removed' or 'moved' (other levels), with the
        levels before and after. The pairs of a concept with itself are kept up
        to date but not listed. A release already applied changes nothing, and
        one whose links form a cycle is rejected.
        """
        checkpoint_root(self.spark)
        old, links = self.closure(), hierarchy_links(concept, relationship).checkpoint()
        old_links = self.store.rows("links")
        moved = links.exceptAll(old_links).union(old_links.exceptAll(links)).select("child").distinct().checkpoint()
        known = old.where("min_levels_of_separation = 0").select(F.col(PAIR[1]).alias("id"))
        current = concept.where("standard_concept = 'S'").select(F.col("concept_id").cast("long").alias("id")).distinct()
        below = old.join(moved, old[PAIR[0]] == moved["child"], "left_semi").select(F.col(PAIR[1]).alias("id"))
        # On the way up to the first changed link all links are old ones, so the stored pairs name everyone affected.
        affected = (below.union(moved).union(current.exceptAll(known)).union(known.exceptAll(current))
                    .distinct().checkpoint())
        before = old.join(affected, old[PAIR[1]] == affected["id"], "left_semi")
        selves = current.join(affected, "id", "left_semi").select(
            F.col("id").alias(PAIR[0]), F.col("id").alias(PAIR[1]), *[F.lit(0).alias(c) for c in LEVELS])
        after = _paths_from(affected, links, old).unionByName(selves).checkpoint()
        changes = sinks.write_and_read(_differences(before, after), f"{new_work_dir(self.spark, 'hierarchy-changes')}/changes")
        if not affected.isEmpty():
            change = self.store.change()
            touched = self.store.buckets_of(affected, "id")
            stay = self.store.rows("closure", touched).join(affected, F.col(PAIR[1]) == F.col("id"), "left_anti")
            self.store.replace(change, "closure", PAIR[1], stay.unionByName(after), touched)
            touched = self.store.buckets_of(moved, "child")
            if touched:
                self.store.replace(change, "links", "child", links.where(self.store.bucket("child").isin(touched)), touched)
            self.store.commit(change)
        return changes


def _paths_from(affected: DataFrame, links: DataFrame, old: DataFrame) -> DataFrame:
    """All ancestors of the affected concepts with their levels.

    Paths are followed link by link only while they stay among affected
    concepts. From the first other concept on, its stored ancestors hold.
    """
    up = links.join(affected, links["child"] == affected["id"], "left_semi").checkpoint()
    inside = affected.withColumnRenamed("id", PAIR[0])
    step = up.select(F.col("parent").alias(PAIR[0]), F.col("child").alias(PAIR[1])).checkpoint()
    walked, level = step.withColumn("level", F.lit(1)), 1
    while not step.isEmpty():
        if not step.where(F.col(PAIR[0]) == F.col(PAIR[1])).isEmpty():
            raise ValueError(f"'Is a' links form a cycle of {level} concepts or fewer")
        level += 1
        step = (step.join(inside, PAIR[0], "left_semi").join(up, F.col(PAIR[0]) == F.col("child"))
                .select(F.col("parent").alias(PAIR[0]), PAIR[1]).distinct().checkpoint())
        walked = walked.unionByName(step.withColumn("level", F.lit(level)))
    near = walked.groupBy(*PAIR).agg(F.min("level").alias(LEVELS[0]), F.max("level").alias(LEVELS[1]))
    higher = old.where("min_levels_of_separation > 0").select(
        F.col(PAIR[0]).alias("top"), F.col(PAIR[1]).alias(PAIR[0]), *[F.col(c).alias(f"more_{c}") for c in LEVELS])
    far = near.join(inside, PAIR[0], "left_anti").join(higher, PAIR[0]).select(
        F.col("top").alias(PAIR[0]), PAIR[1], *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in LEVELS])
    return near.unionByName(far).groupBy(*PAIR).agg(F.min(LEVELS[0]).alias(LEVELS[0]), F.max(LEVELS[1]).alias(LEVELS[1]))


def _differences(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = [rows.where("min_levels_of_separation > 0").select(
        *PAIR, F.col(LEVELS[0]).alias(f"{name}_min_levels"), F.col(LEVELS[1]).alias(f"{name}_max_levels"))
        for name, rows in (("old", before), ("new", after))]
    both = sides[0].join(sides[1], PAIR, "full")
    change = (F.when(F.col("old_min_levels").isNull(), "added").when(F.col("new_min_levels").isNull(), "removed")
              .when((F.col("old_min_levels") != F.col("new_min_levels"))
                    | (F.col("old_max_levels") != F.col("new_max_levels")), "moved"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *PAIR, "change", "old_min_levels", "old_max_levels", "new_min_levels", "new_max_levels")
