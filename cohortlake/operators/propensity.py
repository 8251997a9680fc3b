"""Comparable treated and untreated members: log odds of treatment, and pairs within a caliper.

A logistic regression turns everything known of a member at the index date
into one number, the log odds of being treated. Members are then paired along
that line without comparing everybody with everybody: the line is cut into
cells no wider than the caliper, so any two members of a cell may be paired,
and only those left over look across the border of their cell.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import completed_years
from cohortlake.operators import keys
from cohortlake.operators.cohorts import Study, resolved_labels, treatment_exposures
from cohortlake.operators.comparisons import baseline_covariates
from cohortlake.session import new_work_dir
from cohortlake.sources import sinks

# Largest distance in a pair, in standard deviations of the log odds.
CALIPER = 0.2
# Cell widths tried in turn, as shares of the caliper: close pairs come first.
CELL_SHARES = (1 / 8, 1)
# A slight penalty keeps the log odds finite when a covariate separates the groups.
PENALTY = 1e-3
DOMAINS = ("condition", "drug", "procedure", "measurement")


def member_covariates(study: Study) -> tuple[DataFrame, dict[str, str]]:
    """(person_id, treated, x0, x1, ...) per member with a birth date, and each x column's covariate.

    Covariates are the age at the index date, being female, each comorbidity
    by the index date, and the number of records per domain in the year before.
    """
    labels = resolved_labels(study)
    people = study.src.person_rows.where("BIRTHDATE IS NOT NULL").select("person_id", "GENDER", "BIRTHDATE")
    members = study.cohort.join(people, "person_id").select(
        "person_id", completed_years("BIRTHDATE", F.col("index_date")).alias("age"),
        F.coalesce(F.upper("GENDER") == "F", F.lit(False)).alias("female"))
    held = study.comorbid_members(before_index=True).groupBy("person_id").agg(
        F.collect_set("comorbidity").alias("held"))
    records = baseline_covariates(study).groupBy("person_id").agg(
        *[F.sum(F.when(F.col("domain") == d, F.col("n_records"))).alias(d) for d in DOMAINS])
    treated = treatment_exposures(study).select("person_id").distinct().withColumn("treated", F.lit(1))
    values = {"age": F.col("age"), "female": F.col("female").cast("int")}
    values |= {label: F.coalesce(F.array_contains("held", label), F.lit(False)).cast("int") for label in labels}
    values |= {d: F.coalesce(d, F.lit(0)) for d in DOMAINS}
    names = {f"x{i}": name for i, name in enumerate(values)}
    joined = (members.join(held, "person_id", "left").join(records, "person_id", "left")
              .join(treated, "person_id", "left"))
    return joined.select("person_id", F.coalesce("treated", F.lit(0)).alias("treated"),
                         *[values[name].cast("double").alias(x) for x, name in names.items()]), names


def treatment_log_odds(members: DataFrame, covariates: list[str]) -> DataFrame:
    """``members`` with ``log_odds`` of ``treated`` by a logistic regression on ``covariates``.

    Coefficients are cut to eight digits, so that the order in which partial
    sums arrive cannot change a pair later. If all members are treated, or
    none, everybody has the same log odds.
    """
    n, n_treated = members.agg(F.count("*"), F.coalesce(F.sum("treated"), F.lit(0))).first()
    if n_treated in (0, n):
        return members.withColumn("log_odds", F.lit(math.log((n_treated + 0.5) / (n - n_treated + 0.5))))
    rows = VectorAssembler(inputCols=covariates, outputCol="features").transform(members)
    model = LogisticRegression(labelCol="treated", regParam=PENALTY, maxIter=200, tol=1e-10).fit(rows)
    odds = F.lit(_digits(model.intercept, 8))
    for name, weight in zip(covariates, model.coefficients):
        odds = odds + F.col(name) * F.lit(_digits(weight, 8))
    return members.withColumn("log_odds", odds)


def _digits(x: float, n: int) -> float:
    return float(f"{x:.{n}g}")


def caliper_pairs(members: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Pairs of one treated and one untreated member with close ``log_odds``; nobody is in two.

    ``members`` holds (person_id, treated, log_odds), each person once. Log
    odds in a pair differ by at most ``caliper`` standard deviations, and no
    two people left over could still be paired. Returns (treated_person_id,
    untreated_person_id, treated_log_odds, untreated_log_odds, gap), the gap
    in standard deviations. The same members give the same pairs.
    """
    spark = members.sparkSession
    out = new_work_dir(spark, "caliper-pairs")
    left = sinks.write_and_read(members.select("person_id", "treated", "log_odds"), f"{out}/members")
    # Without any spread all members are alike, and any unit of length will do.
    unit = _digits(left.agg(F.stddev_samp("log_odds")).first()[0] or 0.0, 12) or 1.0
    # Rounding must not put two members into one cell who are further apart than the caliper.
    width = caliper * unit * (1 - 1e-12)
    steps = [(F.floor(F.col("log_odds") / (width * share)), F.xxhash64("person_id")) for share in CELL_SHARES]
    # What is left of a cell is all treated or all untreated. Two neighbouring cells are paired from their
    # common border outwards, so the first pair that is too far apart shows that all later ones are too.
    cell = F.floor(F.col("log_odds") / width)
    for shift in (0, 1):
        block = F.floor((cell + shift) / 2)
        steps.append((block, F.abs(F.col("log_odds") - (2 * block + 1 - shift) * width)))
    found = []
    for i, (block, order) in enumerate(steps):
        pairs = sinks.write_and_read(_pair_in_blocks(left, block, order, unit, caliper), f"{out}/pairs-{i}")
        found.append(f"{out}/pairs-{i}")
        if i < len(steps) - 1:
            paired = pairs.select(F.explode(F.array("treated_person_id", "untreated_person_id")).alias("person_id"))
            left = sinks.write_and_read(left.join(paired, "person_id", "left_anti"), f"{out}/left-{i}")
    return spark.read.parquet(*found)


def _pair_in_blocks(members: DataFrame, block, order, unit: float, caliper: float) -> DataFrame:
    """Pair the k-th treated with the k-th untreated member of every block, if they are close enough.

    Places come from one ranking of all members, so a block that holds most of them is spread over tasks.
    """
    placed = keys.rank_keys(members.withColumn("block", block).withColumn("order", order),
                            ["block", "treated", "order", "person_id"], "place")
    first = placed.groupBy("block", "treated").agg(F.min("place").alias("first"))
    turns = placed.join(first, ["block", "treated"]).withColumn("turn", F.col("place") - F.col("first"))
    sides = [turns.where(F.col("treated") == flag).select(
        "block", "turn", F.col("person_id").alias(f"{name}_person_id"), F.col("log_odds").alias(f"{name}_log_odds"))
        for flag, name in ((1, "treated"), (0, "untreated"))]
    gap = F.abs(F.col("treated_log_odds") - F.col("untreated_log_odds")) / unit
    return (sides[0].join(sides[1], ["block", "turn"]).withColumn("gap", gap).where(F.col("gap") <= caliper)
            .select("treated_person_id", "untreated_person_id", "treated_log_odds", "untreated_log_odds", "gap"))


def covariate_balance(members: DataFrame, names: dict[str, str], pairs: DataFrame) -> DataFrame:
    """Standardised difference of every covariate between the groups, before and after pairing.

    The unit is the root of the mean of both groups' sample variances among
    all members; a difference is NULL if that is 0 or undefined, or if a group is empty.
    """
    paired = pairs.select(F.explode(F.array("treated_person_id", "untreated_person_id")).alias("person_id"),
                          F.lit(True).alias("paired"))
    values = members.join(paired, "person_id", "left").unpivot(["treated", "paired"], list(names), "x", "value")

    def of(group, only_paired=False):
        chosen = F.col("treated") == group
        return F.when(chosen & F.col("paired") if only_paired else chosen, F.col("value"))

    spread = F.sqrt((F.var_samp(of(1)) + F.var_samp(of(0))) / 2)
    totals = pairs.agg(F.count("*").alias("n_pairs"), F.max("gap").alias("widest_gap"))
    label = F.create_map(*[F.lit(text) for pair in names.items() for text in pair])
    sums = values.groupBy("x").agg(spread.alias("s"), (F.avg(of(1)) - F.avg(of(0))).alias("before"),
                                   (F.avg(of(1, True)) - F.avg(of(0, True))).alias("after"))
    return sums.join(F.broadcast(totals)).select(
        label[F.col("x")].alias("covariate"), F.try_divide("before", "s").alias("difference_before"),
        F.try_divide("after", "s").alias("difference_after"), "n_pairs", "widest_gap")


def comparable_groups(study: Study, out: str) -> DataFrame:
    """Balance report of treated and untreated members; the pairs are stored in ``matched_pairs`` below ``out``."""
    members, names = member_covariates(study)
    members = sinks.write_and_read(treatment_log_odds(sinks.write_and_read(members, f"{out}/covariates"), list(names)),
                                   f"{out}/members")
    pairs = sinks.write_and_read(caliper_pairs(members), f"{out}/matched_pairs")
    return covariate_balance(members, names, pairs)
