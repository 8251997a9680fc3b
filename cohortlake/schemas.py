"""Declared schemas of the extracts, vocabulary and model tables.

Extract columns keep the exporter's own names and case. Codes and values are
always text, never inferred as numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampNTZType()
L, I, DBL = T.LongType(), T.IntegerType(), T.DoubleType()
MONEY = T.DecimalType(14, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("Id", S), ("BIRTHDATE", D), ("DEATHDATE", D), ("GENDER", S),
                        ("RACE", S), ("ETHNICITY", S), ("CITY", S), ("STATE", S), ("ZIP", S)),
    "encounters": _schema(("Id", S), ("START", TS), ("STOP", TS), ("PATIENT", S),
                          ("ORGANIZATION", S), ("PROVIDER", S), ("PAYER", S),
                          ("ENCOUNTERCLASS", S), ("CODE", S),
                          ("TOTAL_CLAIM_COST", MONEY), ("PAYER_COVERAGE", MONEY)),
    "conditions": _schema(("START", D), ("STOP", D), ("PATIENT", S), ("ENCOUNTER", S),
                          ("CODE", S), ("DESCRIPTION", S)),
    "medications": _schema(("START", TS), ("STOP", TS), ("PATIENT", S), ("ENCOUNTER", S),
                           ("CODE", S), ("DESCRIPTION", S), ("DISPENSES", L),
                           ("TOTALCOST", MONEY)),
    "procedures": _schema(("START", TS), ("STOP", TS), ("PATIENT", S), ("ENCOUNTER", S),
                          ("CODE", S), ("DESCRIPTION", S), ("BASE_COST", MONEY)),
    "observations": _schema(("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CATEGORY", S),
                            ("CODE", S), ("VALUE", S), ("UNITS", S), ("TYPE", S)),
    "immunizations": _schema(("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S), ("DESCRIPTION", S),
                             ("BASE_COST", MONEY)),
    "allergies": _schema(("START", D), ("STOP", D), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S), ("SYSTEM", S),
                         ("DESCRIPTION", S), ("TYPE", S), ("CATEGORY", S), ("REACTION1", S), ("DESCRIPTION1", S),
                         ("SEVERITY1", S), ("REACTION2", S), ("DESCRIPTION2", S), ("SEVERITY2", S)),
    "careplans": _schema(("Id", S), ("START", D), ("STOP", D), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S),
                         ("DESCRIPTION", S), ("REASONCODE", S), ("REASONDESCRIPTION", S)),
    "devices": _schema(("START", TS), ("STOP", TS), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S),
                       ("DESCRIPTION", S), ("UDI", S)),
    "supplies": _schema(("DATE", D), ("PATIENT", S), ("ENCOUNTER", S), ("CODE", S), ("DESCRIPTION", S), ("QUANTITY", L)),
    "imaging_studies": _schema(("Id", S), ("DATE", TS), ("PATIENT", S), ("ENCOUNTER", S), ("SERIES_UID", S),
                               ("BODYSITE_CODE", S), ("BODYSITE_DESCRIPTION", S), ("MODALITY_CODE", S),
                               ("MODALITY_DESCRIPTION", S), ("INSTANCE_UID", S), ("SOP_CODE", S),
                               ("SOP_DESCRIPTION", S), ("PROCEDURE_CODE", S)),
    "organizations": _schema(("Id", S), ("NAME", S), ("CITY", S), ("STATE", S), ("ZIP", S),
                             ("UTILIZATION", L)),
    "providers": _schema(("Id", S), ("ORGANIZATION", S), ("NAME", S), ("GENDER", S),
                         ("SPECIALITY", S), ("UTILIZATION", L)),
    "payers": _schema(("Id", S), ("NAME", S), ("OWNERSHIP", S), ("STATE_HEADQUARTERED", S)),
    "claims": _schema(("Id", S), ("PATIENTID", S), ("PROVIDERID", S), ("PRIMARYPATIENTINSURANCEID", S),
                      ("SECONDARYPATIENTINSURANCEID", S), ("APPOINTMENTID", S), ("CURRENTILLNESSDATE", TS),
                      ("SERVICEDATE", TS), ("SUPERVISINGPROVIDERID", S), ("STATUS1", S), ("STATUS2", S), ("STATUSP", S),
                      ("OUTSTANDING1", MONEY), ("OUTSTANDING2", MONEY), ("OUTSTANDINGP", MONEY)),
    "claims_transactions": _schema(("ID", S), ("CLAIMID", S), ("CHARGEID", L), ("PATIENTID", S), ("TYPE", S),
                                   ("AMOUNT", MONEY), ("METHOD", S), ("FROMDATE", TS), ("TODATE", TS),
                                   ("PLACEOFSERVICE", S), ("PROCEDURECODE", S), ("UNITS", L), ("UNITAMOUNT", MONEY),
                                   ("PAYMENTS", MONEY), ("ADJUSTMENTS", MONEY), ("TRANSFERS", MONEY),
                                   ("OUTSTANDING", MONEY), ("APPOINTMENTID", S), ("PROVIDERID", S)),
}

# The six extracts in load order; patients is the only required one.
EXTRACTS = ("patients", "encounters", "conditions", "medications", "procedures", "observations")
# Event extracts carry PATIENT; all but encounters also carry ENCOUNTER.
EVENT_EXTRACTS = EXTRACTS[1:]
# Reference tables that have no patient key and pass through subsetting.
REFERENCE_TABLES = ("organizations", "providers")

# Extracts that the patient-record load leaves out.
REMAINING_EXTRACTS = ("immunizations", "allergies", "careplans", "devices", "supplies", "imaging_studies",
                      "organizations", "providers", "payers", "claims", "claims_transactions")
# Vocabulary tables delivered beside the core ones, which load whole.
CATALOGUES = ("vocabulary", "domain", "concept_class", "relationship", "concept_synonym")

# Vocabulary as delivered: dates are YYYYMMDD text, amounts are text.
RAW_VOCABULARY_SCHEMAS: dict[str, T.StructType] = {
    "concept": _schema(("concept_id", L), ("concept_name", S), ("domain_id", S),
                       ("vocabulary_id", S), ("concept_class_id", S), ("standard_concept", S),
                       ("concept_code", S), ("valid_start_date", S), ("valid_end_date", S),
                       ("invalid_reason", S)),
    "concept_relationship": _schema(("concept_id_1", L), ("concept_id_2", L),
                                    ("relationship_id", S), ("valid_start_date", S),
                                    ("valid_end_date", S), ("invalid_reason", S)),
    "concept_ancestor": _schema(("ancestor_concept_id", L), ("descendant_concept_id", L),
                                ("min_levels_of_separation", I),
                                ("max_levels_of_separation", I)),
    "drug_strength": _schema(("drug_concept_id", L), ("ingredient_concept_id", L),
                             ("amount_value", S), ("amount_unit_concept_id", L),
                             ("valid_start_date", S), ("valid_end_date", S)),
}
VOCABULARY_TABLES = tuple(RAW_VOCABULARY_SCHEMAS)
# Columns holding YYYYMMDD text, per vocabulary table.
VOCABULARY_DATE_COLUMNS = {
    "concept": ("valid_start_date", "valid_end_date"),
    "concept_relationship": ("valid_start_date", "valid_end_date"),
    "concept_ancestor": (),
    "drug_strength": ("valid_start_date", "valid_end_date"),
}

# Columns of the nine mapped model tables, in order.
CDM_COLUMNS: dict[str, tuple[str, ...]] = {
    "person": ("person_id", "gender_concept_id", "year_of_birth", "month_of_birth",
               "day_of_birth", "birth_datetime", "race_concept_id", "ethnicity_concept_id",
               "gender_source_value", "race_source_value", "ethnicity_source_value",
               "person_source_value"),
    "observation_period": ("observation_period_id", "person_id", "observation_period_start_date",
                           "observation_period_end_date", "period_type_concept_id"),
    "visit_occurrence": ("visit_occurrence_id", "person_id", "visit_concept_id",
                         "visit_start_date", "visit_end_date", "visit_type_concept_id",
                         "visit_source_value", "visit_source_concept_id"),
    "condition_occurrence": ("condition_occurrence_id", "person_id", "condition_concept_id",
                             "condition_start_date", "condition_end_date",
                             "condition_type_concept_id", "condition_status_concept_id",
                             "visit_occurrence_id", "condition_source_value",
                             "condition_source_concept_id"),
    "drug_exposure": ("drug_exposure_id", "person_id", "drug_concept_id",
                      "drug_exposure_start_date", "drug_exposure_end_date", "drug_type_concept_id",
                      "visit_occurrence_id", "drug_source_value", "drug_source_concept_id"),
    "measurement": ("measurement_id", "person_id", "measurement_concept_id", "measurement_date",
                    "measurement_type_concept_id", "value_as_number", "unit_concept_id",
                    "visit_occurrence_id", "measurement_source_value",
                    "measurement_source_concept_id"),
    "procedure_occurrence": ("procedure_occurrence_id", "person_id", "procedure_concept_id",
                             "procedure_date", "procedure_type_concept_id", "visit_occurrence_id",
                             "procedure_source_value", "procedure_source_concept_id"),
    "observation": ("observation_id", "person_id", "observation_concept_id", "observation_date",
                    "observation_type_concept_id", "value_as_string", "value_as_number",
                    "unit_concept_id", "visit_occurrence_id", "observation_source_value",
                    "observation_source_concept_id"),
    "death": ("person_id", "death_date", "death_type_concept_id"),
}
CDM_TABLES = tuple(CDM_COLUMNS)
