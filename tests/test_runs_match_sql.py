"""Each standard run agrees with its reference SQL run by DuckDB at sf0.01."""

from __future__ import annotations

import os

import pytest

from caretrail.plans import runs
from caretrail.plans import runs_sql as Q
from tests.compare import assert_same
from tests.conftest import data_root, scale_folder

CASES = {
    "bronze_encounter_rows": (runs.bronze_encounter_rows, Q.BRONZE_ENCOUNTER_ROWS_SQL),
    "bronze_lab_rows": (runs.bronze_lab_rows, Q.BRONZE_LAB_ROWS_SQL),
    "silver_stays": (runs.silver_stays, Q.SILVER_STAYS_SQL),
    "quarantined_encounters": (runs.quarantined_encounters, Q.QUARANTINED_ENCOUNTERS_SQL),
    "scored_stays": (runs.scored_stays, Q.SCORED_STAYS_SQL),
    "hospital_metrics": (runs.hospital_metrics, Q.HOSPITAL_METRICS_SQL),
    "patient_metrics": (runs.patient_metrics, Q.PATIENT_METRICS_SQL),
    "diagnosis_metrics": (runs.diagnosis_metrics, Q.DIAGNOSIS_METRICS_SQL),
    "overall_readmission_rates": (runs.overall_readmission_rates, Q.OVERALL_READMISSION_RATES_SQL),
    "risk_distribution": (runs.risk_distribution, Q.RISK_DISTRIBUTION_SQL),
    "los_distribution": (runs.los_distribution, Q.LOS_DISTRIBUTION_SQL),
    "diagnosis_readmissions": (runs.diagnosis_readmissions, Q.DIAGNOSIS_READMISSIONS_SQL),
    "monthly_hospital_readmissions": (
        runs.monthly_hospital_readmissions,
        Q.MONTHLY_HOSPITAL_READMISSIONS_SQL,
    ),
    "risk_category_outcomes": (runs.risk_category_outcomes, Q.RISK_CATEGORY_OUTCOMES_SQL),
    "weekend_admission_outcomes": (
        runs.weekend_admission_outcomes,
        Q.WEEKEND_ADMISSION_OUTCOMES_SQL,
    ),
    "patient_summary": (runs.patient_summary, Q.PATIENT_SUMMARY_SQL),
    "readmission_pairs": (runs.readmission_pairs, Q.READMISSION_PAIRS_SQL),
    "risk_score_with_age": (runs.risk_score_with_age, Q.RISK_SCORE_WITH_AGE_SQL),
    "check_duplicates": (runs.check_duplicates, Q.CHECK_DUPLICATES_SQL),
    "check_required_nulls": (runs.check_required_nulls, Q.CHECK_REQUIRED_NULLS_SQL),
    "check_types": (runs.check_types, Q.CHECK_TYPES_SQL),
    "check_volume": (runs.check_volume, Q.CHECK_VOLUME_SQL),
    "check_date_logic": (runs.check_date_logic, Q.CHECK_DATE_LOGIC_SQL),
    "check_completeness": (runs.check_completeness, Q.CHECK_COMPLETENESS_SQL),
    "check_features": (runs.check_features, Q.CHECK_FEATURES_SQL),
    "check_quarantine": (runs.check_quarantine, Q.CHECK_QUARANTINE_SQL),
    "check_scd2": (runs.check_scd2, Q.CHECK_SCD2_SQL),
    "check_readmission_totals": (runs.check_readmission_totals, Q.CHECK_READMISSION_TOTALS_SQL),
    "check_hospital_metrics": (runs.check_hospital_metrics, Q.CHECK_HOSPITAL_METRICS_SQL),
    "check_risk_distribution": (runs.check_risk_distribution, Q.CHECK_RISK_DISTRIBUTION_SQL),
    "check_aggregate_consistency": (
        runs.check_aggregate_consistency,
        Q.CHECK_AGGREGATE_CONSISTENCY_SQL,
    ),
    "check_file_layout": (runs.check_file_layout, Q.CHECK_FILE_LAYOUT_SQL),
    "check_patient_refs": (runs.check_patient_refs, Q.CHECK_PATIENT_REFS_SQL),
    "check_encounter_refs": (runs.check_encounter_refs, Q.CHECK_ENCOUNTER_REFS_SQL),
    "check_partition_sizes": (runs.check_partition_sizes, Q.CHECK_PARTITION_SIZES_SQL),
    "check_sensitive_tags": (runs.check_sensitive_tags, Q.CHECK_SENSITIVE_TAGS_SQL),
    "check_access_audit": (runs.check_access_audit, Q.CHECK_ACCESS_AUDIT_SQL),
    "health_summary": (runs.health_summary, Q.HEALTH_SUMMARY_SQL),
    "patient_history": (runs.patient_history, Q.PATIENT_HISTORY_SQL),
    "patient_history_merge": (runs.patient_history_merge, Q.PATIENT_HISTORY_MERGE_SQL),
    "patient_history_changes": (runs.patient_history_changes, Q.PATIENT_HISTORY_CHANGES_SQL),
    "null_profile": (runs.null_profile, Q.NULL_PROFILE_SQL),
    "measure_summary": (runs.measure_summary, Q.MEASURE_SUMMARY_SQL),
    "quality_summary": (runs.quality_summary, Q.QUALITY_SUMMARY_SQL),
    "quarantine_by_hospital": (runs.quarantine_by_hospital, Q.QUARANTINE_BY_HOSPITAL_SQL),
    "arrival_latency": (runs.arrival_latency, Q.ARRIVAL_LATENCY_SQL),
    "layer_summary": (runs.layer_summary, Q.LAYER_SUMMARY_SQL),
    "abnormal_labs_per_stay": (runs.abnormal_labs_per_stay, Q.ABNORMAL_LABS_PER_STAY_SQL),
    "abnormal_rate_by_test": (runs.abnormal_rate_by_test, Q.ABNORMAL_RATE_BY_TEST_SQL),
    "orphan_labs": (runs.orphan_labs, Q.ORPHAN_LABS_SQL),
    "parse_encounter_messages": (runs.parse_encounter_messages, Q.PARSE_ENCOUNTER_MESSAGES_SQL),
    "quarantine_encounter_messages": (
        runs.quarantine_encounter_messages,
        Q.QUARANTINE_ENCOUNTER_MESSAGES_SQL,
    ),
    "apply_quality_rules": (runs.apply_quality_rules, Q.APPLY_QUALITY_RULES_SQL),
    "threshold_alerts": (runs.threshold_alerts, Q.THRESHOLD_ALERTS_SQL),
    "ingest_encounters": (runs.ingest_encounters, Q.BRONZE_ENCOUNTER_ROWS_SQL),
    "ingest_labs": (runs.ingest_labs, Q.BRONZE_LAB_ROWS_SQL),
    "build_silver": (runs.build_silver, Q.SILVER_STAYS_SQL),
    "build_gold": (runs.build_gold, Q.PATIENT_METRICS_SQL),
    "daily_refresh": (runs.daily_refresh, Q.DAILY_REFRESH_SQL),
    "stream_encounter_ingest": (
        lambda *a: runs.stream_encounter_ingest(*a).drop("ingestion_timestamp"),
        Q.STREAM_ENCOUNTER_INGEST_SQL,
    ),
    "patient_lookup": (runs.patient_lookup, Q.PATIENT_LOOKUP_SQL),
    "split_unknown_patients": (runs.split_unknown_patients, Q.SPLIT_UNKNOWN_PATIENTS_SQL),
    "patient_history_multi": (runs.patient_history_multi, Q.PATIENT_HISTORY_MULTI_SQL),
    "lab_trend_per_stay": (runs.lab_trend_per_stay, Q.LAB_TREND_PER_STAY_SQL),
    "readmission_by_provider": (runs.readmission_by_provider, Q.READMISSION_BY_PROVIDER_SQL),
    "history_as_of": (runs.history_as_of, Q.HISTORY_AS_OF_SQL),
    "stream_encounter_messages": (
        runs.stream_encounter_messages,
        Q.STREAM_ENCOUNTER_MESSAGES_SQL,
    ),
}

# The odd tables carry nulls, repeated rows and repeated keys.
ODD_CASES = (
    "scored_stays",
    "hospital_metrics",
    "patient_history",
    "quality_summary",
    "parse_encounter_messages",
    "quarantine_encounter_messages",
    "check_types",
    "arrival_latency",
    "abnormal_labs_per_stay",
    "orphan_labs",
    "null_profile",
    "check_duplicates",
)

ORDERED = {
    "top_hospitals": (runs.top_hospitals, Q.TOP_HOSPITALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_run_matches_sql(spark, name):
    fn, sql = CASES[name]
    folder = scale_folder("sf0.01")
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_run_matches_sql_on_odd_tables(spark, name):
    fn, sql = CASES[name]
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_run_matches_sql(spark, name):
    fn, sql = ORDERED[name]
    folder = scale_folder("sf0.01")
    assert_same(fn(spark, folder), folder, sql, ordered=True)
