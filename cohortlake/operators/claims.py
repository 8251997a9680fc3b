"""Money: coverage by payer and year, and claims reconciled with their ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(24,2)")


def payer_coverage_by_year(patients: DataFrame, encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Patients, encounters and the paid share of charges per payer and year.

    Encounters without a payer form a group of their own. Only encounters
    with both amounts count towards the share.
    """
    known = patients.select(F.col("Id").alias("PATIENT")).distinct()
    visits = (encounters.select("Id", "PATIENT", "PAYER", "START", "TOTAL_CLAIM_COST", "PAYER_COVERAGE")
              .dropDuplicates(["Id"]).join(known, "PATIENT", "left_semi"))
    both = F.col("TOTAL_CLAIM_COST").isNotNull() & F.col("PAYER_COVERAGE").isNotNull()
    # One row per patient first: a payer with most of the patients is then summed in parallel.
    each = visits.groupBy(F.col("PAYER").alias("payer_id"), F.year("START").alias("year"), "PATIENT").agg(
        F.count("*").alias("n"), F.sum(F.when(both, F.col("TOTAL_CLAIM_COST"))).alias("charge"),
        F.sum(F.when(both, F.col("PAYER_COVERAGE"))).alias("paid"))
    groups = each.groupBy("payer_id", "year").agg(
        F.count("*").alias("n_patients"), F.sum("n").alias("n_encounters"),
        _total(F.col("charge")).alias("total_charge"), _total(F.col("paid")).alias("total_paid"))
    names = payers.select(F.col("Id").alias("payer_id"), F.col("NAME").alias("payer_name"))
    share = F.try_divide(F.col("total_paid").cast("double"), F.col("total_charge").cast("double"))
    return groups.join(names, "payer_id", "left").select(
        "payer_id", "year", "payer_name", "n_patients", "n_encounters", "total_charge", "total_paid",
        share.alias("paid_share"))


def ledger_charges(procedures: DataFrame, medications: DataFrame) -> DataFrame:
    """(claim_id, source, amount) of every distinct procedure and medication row."""
    return (procedures.distinct().select(F.col("ENCOUNTER").alias("claim_id"), F.lit("procedure").alias("source"),
                                         F.col("BASE_COST").alias("amount"))
            .union(medications.distinct().select("ENCOUNTER", F.lit("medication"), "TOTALCOST")))


def reconcile_claims(encounters: DataFrame, charges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(claims with their balance, charges that belong to no claim).

    Each encounter is a claim with one payment; ``charges`` come from
    ledger_charges.
    """
    claims = encounters.select(F.col("Id").alias("claim_id"), "PAYER_COVERAGE").dropDuplicates(["claim_id"])
    sums = charges.where("claim_id IS NOT NULL").groupBy("claim_id").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("n"))
    zero = F.lit(0)
    both = claims.join(sums, "claim_id", "left").select(
        "claim_id", F.coalesce("amount", zero).cast("decimal(24,2)").alias("charged"),
        F.coalesce("PAYER_COVERAGE", zero).cast("decimal(24,2)").alias("paid"),
        (F.coalesce("n", zero) + 1).cast("long").alias("n_transactions"))
    balance = (F.col("charged") - F.col("paid")).cast("decimal(24,2)")
    outcome = F.when(balance == 0, "settled").when(balance > 0, "open").otherwise("overpaid")
    reconciled = both.select("claim_id", "charged", "paid", balance.alias("balance"), outcome.alias("outcome"),
                             "n_transactions")
    unclaimed = charges.where("claim_id IS NULL").union(
        charges.where("claim_id IS NOT NULL").join(claims, "claim_id", "left_anti"))
    return reconciled, unclaimed
