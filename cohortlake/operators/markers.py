"""Inflammatory marker values of all laboratories in one unit per marker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.functions.dates import day_of
from cohortlake.functions.values import parse_number
from cohortlake.operators.cdm import CdmSource, measurement_observations

# LOINC code, marker, target unit and the factor from each known unit to it.
MARKER_UNITS = (
    ("1988-5", "C-reactive protein", "mg/L",
     {"mg/L": 1.0, "mg/l": 1.0, "ug/mL": 1.0, "mg/dL": 10.0, "g/L": 1000.0, "nmol/L": 0.105}),
    ("4537-7", "Erythrocyte sedimentation rate", "mm/h", {"mm/h": 1.0, "mm/hr": 1.0, "cm/h": 10.0}),
)


def harmonised_markers(src: CdmSource, markers=MARKER_UNITS) -> DataFrame:
    """Marker values from observations and outside laboratories, as sent and in the target unit.

    A missing or unknown unit gives no harmonised value; units are never guessed.
    """
    columns = ("PATIENT", "CODE", "DATE", "VALUE", "UNITS")
    own = measurement_observations(src["observations"]).select(*columns, F.lit(None).cast("string").alias("LABORATORY"))
    rows = own.unionByName(src["outside_results"].select(*columns, "LABORATORY"))
    rows = src.with_person(rows.where(F.col("CODE").isin([code for code, *_ in markers])))
    marker = target = factor = F.lit(None)
    for code, name, unit, factors in markers:
        here = F.col("CODE") == code
        marker, target = F.when(here, name).otherwise(marker), F.when(here, unit).otherwise(target)
        table = F.create_map(*[F.lit(x) for pair in factors.items() for x in pair])
        factor = F.when(here, F.try_element_at(table, F.col("UNITS"))).otherwise(factor)
    value = parse_number("VALUE")
    return rows.select(
        "person_id", marker.alias("marker"), day_of("DATE").alias("measurement_date"),
        F.col("LABORATORY").alias("laboratory"), value.alias("value_as_number"),
        F.col("UNITS").alias("unit_source_value"), (value * factor).alias("harmonised_value"),
        target.alias("target_unit"))
