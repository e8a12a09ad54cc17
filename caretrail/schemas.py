"""Schemas of the delivered inputs and column lists of the layer tables."""

from __future__ import annotations

from pyspark.sql import types as T

ENCOUNTER_RAW = T.StructType(
    [
        T.StructField("encounter_id", T.StringType()),
        T.StructField("patient_mrn", T.StringType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("primary_provider", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LAB_RAW = T.StructType(
    [
        T.StructField("lab_id", T.StringType()),
        T.StructField("encounter_id", T.StringType()),
        T.StructField("test_name", T.StringType()),
        T.StructField("result_value", T.DoubleType()),
        T.StructField("reference_range", T.StringType()),
        T.StructField("test_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PATIENTS = T.StructType(
    [
        T.StructField("patient_mrn", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("sex", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

ENCOUNTER_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """A schema as text, to be extended with further columns."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTER_RAW.fields]
LAB_COLUMNS = [f.name for f in LAB_RAW.fields]

# Raw encounter columns an ingest refuses to run without; the provider is
# optional in deliveries.
ENCOUNTER_REQUIRED_ON_INGEST = [c for c in ENCOUNTER_COLUMNS if c != "primary_provider"]

# Columns added to every bronze row.
AUDIT_COLUMNS = [
    "ingestion_timestamp",
    "ingestion_date",
    "data_quality_flag",
    "ingestion_batch_id",
    "year",
    "month",
    "day",
]

BRONZE_ENCOUNTER_COLUMNS = ENCOUNTER_COLUMNS + AUDIT_COLUMNS
BRONZE_LAB_COLUMNS = LAB_COLUMNS + AUDIT_COLUMNS

STAY_FEATURE_COLUMNS = [
    "length_of_stay",
    "is_weekend_admission",
    "admission_month",
    "los_category",
]

SILVER_ENCOUNTER_COLUMNS = (
    BRONZE_ENCOUNTER_COLUMNS
    + STAY_FEATURE_COLUMNS
    + ["lab_count", "silver_processing_timestamp"]
)

QUARANTINE_COLUMNS = BRONZE_ENCOUNTER_COLUMNS + [
    "quarantine_reason",
    "quarantine_timestamp",
]

SCORED_STAY_COLUMNS = [
    "encounter_id",
    "patient_mrn",
    "hospital",
    "diagnosis",
    "admission_date",
    "discharge_date",
    "length_of_stay",
    "next_admission_date",
    "days_to_next_admission",
    "readmitted_30d",
    "readmitted_90d",
    "base_risk_score",
    "risk_category",
]

HISTORY_COLUMNS = [
    "patient_mrn",
    "hospital",
    "ingestion_date",
    "effective_date",
    "end_date",
    "is_current",
]

HOSPITAL_METRIC_COLUMNS = [
    "hospital",
    "total_encounters",
    "readmissions_30d",
    "readmissions_90d",
    "avg_los",
    "avg_risk_score",
    "metric_timestamp",
    "metric_date",
    "readmission_rate_30d",
]

PATIENT_METRIC_COLUMNS = ["patient_mrn"] + HOSPITAL_METRIC_COLUMNS

DIAGNOSIS_METRIC_COLUMNS = [
    "diagnosis",
    "hospital",
    "num_encounters",
    "avg_los",
    "min_los",
    "max_los",
    "metric_timestamp",
    "metric_date",
]
