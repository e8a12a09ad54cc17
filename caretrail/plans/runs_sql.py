"""Reference SQL (DuckDB dialect) for the standard runs in :mod:`runs`.

Each constant computes, over views named after the delivered tables, what
the run of the same name returns; the tests compare the two.  Shared steps
are common table expressions composed below.  Timestamps are compared as
naive UTC values and the run time is the standard one.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2025-03-31 23:59:59'"
RUN_DATE = "DATE '2025-03-31'"

_ENC_RAW = """encounter_id, patient_mrn, admission_date, discharge_date, diagnosis,
    hospital, primary_provider, source_file, received_at"""

_ENC_ORDER = """received_at DESC NULLS LAST, patient_mrn DESC NULLS LAST,
    admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST,
    diagnosis DESC NULLS LAST, hospital DESC NULLS LAST,
    primary_provider DESC NULLS LAST, source_file DESC NULLS LAST"""

_LAB_RAW = """lab_id, encounter_id, test_name, result_value, reference_range,
    test_date, received_at"""

_LAB_ORDER = """received_at DESC NULLS LAST, encounter_id DESC NULLS LAST,
    test_name DESC NULLS LAST, result_value DESC NULLS LAST,
    reference_range DESC NULLS LAST, test_date DESC NULLS LAST"""

_REASON = """CASE
      WHEN patient_mrn IS NULL OR encounter_id IS NULL OR admission_date IS NULL
           OR diagnosis IS NULL THEN 'missing_required_fields'
      WHEN NOT coalesce(discharge_date >= admission_date, false) THEN 'invalid_date_logic'
    END"""

_HIGH_RISK = """('Sepsis', 'Acute kidney injury', 'Stroke', 'Myocardial infarction',
    'Acute coronary syndrome')"""


def pct(num: str, den: str, scale: int = 2) -> str:
    """num / den x 100 rounded half up from the exact quotient (integers)."""
    f = 10**scale
    return (
        f"CASE WHEN ({den}) > 0 THEN CAST((2 * CAST({num} AS HUGEINT) * 100 * {f} + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {float(f)} END"
    )


def ratio(num: str, den: str, scale: int = 0) -> str:
    """num / den rounded half up from the exact quotient (integers)."""
    f = 10**scale
    return (
        f"CASE WHEN ({den}) > 0 THEN CAST((2 * CAST({num} AS HUGEINT) * {f} + ({den})) "
        f"// (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {float(f)} END"
    )


def round2(expr: str) -> str:
    """Round an inexact double half up to 2 places via DECIMAL(28, 10)."""
    return f"CAST(round(CAST({expr} AS DECIMAL(28,10)), 2) AS DOUBLE)"


def pipeline_ctes(run_ts: str = "2025-03-31 23:59:59", arrived_before: str | None = None) -> dict:
    """Common table expressions of the layer pipeline for one run time and,
    optionally, only the rows received before a timestamp."""
    ts = f"TIMESTAMP '{run_ts}'"
    day = f"CAST({ts} AS DATE)"
    audit = f"""{ts} AS ingestion_timestamp, {day} AS ingestion_date,
    'raw' AS data_quality_flag, strftime({ts}, '%Y%m%d_%H%M%S') AS ingestion_batch_id,
    CAST(year({ts}) AS INTEGER) AS year, CAST(month({ts}) AS INTEGER) AS month,
    CAST(day({ts}) AS INTEGER) AS day"""
    cut = f"WHERE timezone('UTC', received_at) < TIMESTAMP '{arrived_before}'" if arrived_before else ""
    bronze = f"""
raw_enc AS (
  SELECT encounter_id, patient_mrn, admission_date, discharge_date, diagnosis, hospital,
         primary_provider, source_file, timezone('UTC', received_at) AS received_at
  FROM encounters {cut}
),
bronze AS (
  SELECT {_ENC_RAW}, {audit} FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY {_ENC_ORDER}) AS rn
    FROM raw_enc WHERE encounter_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT {_ENC_RAW}, {audit} FROM (SELECT DISTINCT * FROM raw_enc WHERE encounter_id IS NULL)
),
tagged AS (SELECT *, {_REASON} AS quarantine_reason FROM bronze)"""
    labs = f"""
raw_lab AS (
  SELECT lab_id, encounter_id, test_name, result_value, reference_range, test_date,
         timezone('UTC', received_at) AS received_at
  FROM labs {cut}
),
bronze_labs AS (
  SELECT {_LAB_RAW}, {audit} FROM (
    SELECT *, row_number() OVER (PARTITION BY lab_id ORDER BY {_LAB_ORDER}) AS rn
    FROM raw_lab WHERE lab_id IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT {_LAB_RAW}, {audit} FROM (SELECT DISTINCT * FROM raw_lab WHERE lab_id IS NULL)
)"""
    silver = f"""{bronze},{labs},
lab_counts AS (
  SELECT encounter_id, count(*) AS lab_count FROM bronze_labs
  WHERE encounter_id IS NOT NULL GROUP BY encounter_id
),
silver AS (
  SELECT t.encounter_id, patient_mrn, admission_date, discharge_date, diagnosis, hospital,
    primary_provider, source_file, received_at, ingestion_timestamp, ingestion_date,
    'clean' AS data_quality_flag, ingestion_batch_id, year, month, day,
    CAST(date_diff('day', admission_date, discharge_date) AS INTEGER) AS length_of_stay,
    coalesce(dayofweek(admission_date) IN (0, 6), false) AS is_weekend_admission,
    CAST(month(admission_date) AS INTEGER) AS admission_month,
    CASE WHEN date_diff('day', admission_date, discharge_date) <= 3 THEN 'short'
         WHEN date_diff('day', admission_date, discharge_date) <= 7 THEN 'medium'
         ELSE 'long' END AS los_category,
    coalesce(lc.lab_count, 0) AS lab_count,
    {ts} AS silver_processing_timestamp
  FROM tagged t LEFT JOIN lab_counts lc ON t.encounter_id = lc.encounter_id
  WHERE quarantine_reason IS NULL
)"""
    scored = f"""{silver},
seq AS (
  SELECT encounter_id, patient_mrn, hospital, diagnosis, admission_date, discharge_date,
    length_of_stay,
    lead(admission_date) OVER w AS next_admission_date,
    lead(encounter_id) OVER w AS next_encounter_id,
    lead(hospital) OVER w AS next_hospital
  FROM silver
  WINDOW w AS (PARTITION BY patient_mrn ORDER BY admission_date, discharge_date, encounter_id)
),
scored_all AS (
  SELECT *,
    CAST(date_diff('day', discharge_date, next_admission_date) AS INTEGER) AS days_to_next_admission,
    CASE WHEN date_diff('day', discharge_date, next_admission_date) <= 30 THEN 1 ELSE 0 END AS readmitted_30d,
    CASE WHEN date_diff('day', discharge_date, next_admission_date) <= 90 THEN 1 ELSE 0 END AS readmitted_90d,
    (CASE WHEN length_of_stay > 7 THEN 20 ELSE 0 END
     + CASE WHEN diagnosis IN {_HIGH_RISK} THEN 25 ELSE 0 END) AS base_risk_score
  FROM seq
),
scored AS (
  SELECT encounter_id, patient_mrn, hospital, diagnosis, admission_date, discharge_date,
    length_of_stay, next_admission_date, days_to_next_admission, readmitted_30d, readmitted_90d,
    base_risk_score,
    CASE WHEN base_risk_score >= 40 THEN 'high' WHEN base_risk_score >= 20 THEN 'medium'
         ELSE 'low' END AS risk_category,
    next_encounter_id, next_hospital
  FROM scored_all
)"""
    return {"bronze": bronze, "labs": labs, "silver": silver, "scored": scored}


_STD = pipeline_ctes()
BRONZE_CTE = _STD["bronze"]
BRONZE_LABS_CTE = _STD["labs"]
SILVER_CTE = _STD["silver"]
SCORED_CTE = _STD["scored"]


def _metrics(keys: str, ts: str = RUN_TS) -> str:
    return f"""SELECT {keys}, count(*) AS total_encounters,
    CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
    CAST(sum(readmitted_90d) AS BIGINT) AS readmissions_90d,
    avg(length_of_stay) AS avg_los, avg(base_risk_score) AS avg_risk_score,
    {ts} AS metric_timestamp, CAST({ts} AS DATE) AS metric_date,
    {pct('sum(readmitted_30d)', 'count(*)')} AS readmission_rate_30d
  FROM scored GROUP BY {keys}"""


BRONZE_ENCOUNTER_ROWS_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"

BRONZE_LAB_ROWS_SQL = f"WITH {BRONZE_LABS_CTE} SELECT * FROM bronze_labs"

SILVER_STAYS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

QUARANTINED_ENCOUNTERS_SQL = f"""WITH {BRONZE_CTE}
SELECT *, {RUN_TS} AS quarantine_timestamp FROM tagged WHERE quarantine_reason IS NOT NULL"""

SCORED_STAYS_SQL = f"""WITH {SCORED_CTE}
SELECT * EXCLUDE (next_encounter_id, next_hospital) FROM scored"""

HOSPITAL_METRICS_SQL = f"WITH {SCORED_CTE} {_metrics('hospital')}"

PATIENT_METRICS_SQL = f"WITH {SCORED_CTE} {_metrics('patient_mrn, hospital')}"

DIAGNOSIS_METRICS_SQL = f"""WITH {SILVER_CTE}
SELECT diagnosis, hospital, count(*) AS num_encounters, avg(length_of_stay) AS avg_los,
  min(length_of_stay) AS min_los, max(length_of_stay) AS max_los,
  {RUN_TS} AS metric_timestamp, {RUN_DATE} AS metric_date
FROM silver GROUP BY diagnosis, hospital"""

TOP_HOSPITALS_SQL = f"""WITH {SCORED_CTE}, hm AS ({_metrics('hospital')})
SELECT hospital, total_encounters, readmissions_30d, readmission_rate_30d, avg_los
FROM hm ORDER BY readmission_rate_30d DESC, hospital ASC NULLS LAST LIMIT 5"""

OVERALL_READMISSION_RATES_SQL = f"""WITH {SCORED_CTE}
SELECT count(*) AS total_stays, CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  CAST(sum(readmitted_90d) AS BIGINT) AS readmissions_90d,
  {pct('sum(readmitted_30d)', 'count(*)', 1)} AS readmission_rate_30d_pct,
  {pct('sum(readmitted_90d)', 'count(*)', 1)} AS readmission_rate_90d_pct
FROM scored"""

RISK_DISTRIBUTION_SQL = f"""WITH {SCORED_CTE}
SELECT risk_category, count(*) AS stay_count,
  {pct('count(*)', '(SELECT count(*) FROM scored)', 1)} AS percentage
FROM scored GROUP BY risk_category"""

LOS_DISTRIBUTION_SQL = f"""WITH {SILVER_CTE}
SELECT los_category, count(*) AS stay_count FROM silver GROUP BY los_category"""

DIAGNOSIS_READMISSIONS_SQL = f"""WITH {SCORED_CTE}
SELECT diagnosis, count(*) AS total_encounters, count(DISTINCT patient_mrn) AS unique_patients,
  CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  CAST(sum(readmitted_90d) AS BIGINT) AS readmissions_90d,
  {pct('sum(readmitted_30d)', 'count(*)')} AS readmission_rate_30d,
  {pct('sum(readmitted_90d)', 'count(*)')} AS readmission_rate_90d
FROM scored GROUP BY diagnosis"""

MONTHLY_HOSPITAL_READMISSIONS_SQL = f"""WITH {SCORED_CTE}
SELECT hospital, CAST(date_trunc('month', admission_date) AS DATE) AS admission_month_start,
  count(*) AS total_encounters, CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  {pct('sum(readmitted_30d)', 'count(*)')} AS readmission_rate_30d
FROM scored GROUP BY ALL"""

RISK_CATEGORY_OUTCOMES_SQL = f"""WITH {SCORED_CTE}
SELECT risk_category, count(*) AS total_encounters,
  CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  CAST(sum(readmitted_90d) AS BIGINT) AS readmissions_90d,
  {pct('sum(readmitted_30d)', 'count(*)')} AS readmission_rate_30d,
  {pct('sum(readmitted_90d)', 'count(*)')} AS readmission_rate_90d
FROM scored GROUP BY risk_category"""

WEEKEND_ADMISSION_OUTCOMES_SQL = f"""WITH {SCORED_CTE}
SELECT coalesce(dayofweek(admission_date) IN (0, 6), false) AS is_weekend_admission,
  count(*) AS total_encounters, avg(length_of_stay) AS avg_los,
  CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  {pct('sum(readmitted_30d)', 'count(*)')} AS readmission_rate_30d
FROM scored GROUP BY 1"""

PATIENT_SUMMARY_SQL = f"""WITH {SCORED_CTE}
SELECT patient_mrn, count(*) AS stays, count(DISTINCT hospital) AS hospitals,
  min(admission_date) AS first_admission, max(admission_date) AS last_admission,
  CAST(sum(length_of_stay) AS BIGINT) AS total_los,
  CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  max(base_risk_score) AS max_risk_score
FROM scored GROUP BY patient_mrn"""

READMISSION_PAIRS_SQL = f"""WITH {SCORED_CTE}
SELECT encounter_id AS index_encounter_id, next_encounter_id AS readmit_encounter_id,
  patient_mrn, hospital AS index_hospital, next_hospital AS readmit_hospital,
  days_to_next_admission AS gap_days, days_to_next_admission <= 30 AS within_30d,
  coalesce(hospital = next_hospital, false) AS same_hospital
FROM scored WHERE readmitted_90d = 1"""

RISK_SCORE_WITH_AGE_SQL = f"""WITH {SCORED_CTE},
aged AS (
  SELECT s.encounter_id, s.patient_mrn,
    CAST(year(s.admission_date) - year(p.date_of_birth)
      - CASE WHEN month(s.admission_date) < month(p.date_of_birth)
               OR (month(s.admission_date) = month(p.date_of_birth)
                   AND day(s.admission_date) < day(p.date_of_birth)) THEN 1 ELSE 0 END
      AS INTEGER) AS age_at_admission,
    s.base_risk_score AS score
  FROM scored s LEFT JOIN patients p ON s.patient_mrn = p.patient_mrn
)
SELECT encounter_id, patient_mrn, age_at_admission,
  CAST(score + CASE WHEN age_at_admission > 65 THEN 15 ELSE 0 END AS INTEGER) AS base_risk_score,
  CASE WHEN score + CASE WHEN age_at_admission > 65 THEN 15 ELSE 0 END >= 40 THEN 'high'
       WHEN score + CASE WHEN age_at_admission > 65 THEN 15 ELSE 0 END >= 20 THEN 'medium'
       ELSE 'low' END AS risk_category
FROM aged"""


# ------------------------------------------------------------------ checks

_GOLD = f"gold AS ({_metrics('patient_mrn, hospital')})"
_HOSP = f"hm AS ({_metrics('hospital')})"

CHECK_DUPLICATES_SQL = """
SELECT 'DUPLICATE_ENCOUNTERS' AS check_id, encounter_id, count(*) AS duplicate_count
FROM encounters GROUP BY encounter_id HAVING count(*) > 1
ORDER BY duplicate_count DESC, encounter_id ASC NULLS LAST LIMIT 100"""

CHECK_REQUIRED_NULLS_SQL = f"""WITH {BRONZE_CTE}
SELECT 'NULL_REQUIRED_FIELDS' AS check_id,
  count(*) FILTER (WHERE patient_mrn IS NULL) AS null_patient_mrn,
  count(*) FILTER (WHERE encounter_id IS NULL) AS null_encounter_id,
  count(*) FILTER (WHERE admission_date IS NULL) AS null_admission_date,
  count(*) FILTER (WHERE hospital IS NULL) AS null_hospital
FROM bronze"""

_DATE_OK = """(json_type(payload, '$.{f}') = 'VARCHAR'
    AND regexp_full_match(payload ->> '$.{f}', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(payload ->> '$.{f}', '%Y-%m-%d') IS NOT NULL)"""

_DOCS = """docs AS (
  SELECT * FROM encounter_messages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)"""

CHECK_TYPES_SQL = f"""WITH {_DOCS}
SELECT 'DATA_TYPE_CHECK' AS check_id, count(*) AS total_records,
  count(*) FILTER (WHERE json_type(payload, '$.patient_mrn') IS DISTINCT FROM 'VARCHAR') AS invalid_mrn,
  count(*) FILTER (WHERE NOT coalesce({_DATE_OK.format(f='admission_date')}, false)) AS invalid_date
FROM docs"""

CHECK_VOLUME_SQL = f"""WITH {BRONZE_CTE}
SELECT 'VOLUME_CHECK' AS check_id, count(*) AS total_records,
  count(DISTINCT patient_mrn) AS unique_patients, count(DISTINCT hospital) AS unique_hospitals,
  min(admission_date) AS earliest_admission, max(admission_date) AS latest_admission
FROM bronze"""

CHECK_DATE_LOGIC_SQL = f"""WITH {BRONZE_CTE}
SELECT 'INVALID_DATE_LOGIC' AS check_id,
  count(*) FILTER (WHERE discharge_date < admission_date) AS invalid_records
FROM bronze"""

CHECK_COMPLETENESS_SQL = f"""WITH {SILVER_CTE}
SELECT 'DATA_COMPLETENESS' AS check_id, count(*) AS total_records,
  {pct('count(*)', '(SELECT count(*) FROM bronze)')} AS pass_rate_pct,
  count(*) FILTER (WHERE length_of_stay IS NULL) AS null_los,
  count(*) FILTER (WHERE admission_date IS NULL) AS null_admission_date
FROM silver"""

CHECK_FEATURES_SQL = f"""WITH {BRONZE_CTE},
f AS (
  SELECT CAST(date_diff('day', admission_date, discharge_date) AS INTEGER) AS length_of_stay,
    coalesce(dayofweek(admission_date) IN (0, 6), false) AS is_weekend_admission,
    CASE WHEN date_diff('day', admission_date, discharge_date) <= 3 THEN 'short'
         WHEN date_diff('day', admission_date, discharge_date) <= 7 THEN 'medium'
         ELSE 'long' END AS los_category
  FROM bronze
)
SELECT 'FEATURE_VALIDATION' AS check_id, count(*) AS total_records,
  count(*) FILTER (WHERE length_of_stay >= 0) AS valid_los,
  count(*) FILTER (WHERE is_weekend_admission IS NOT NULL) AS valid_weekend_flag,
  count(*) FILTER (WHERE los_category IN ('short', 'medium', 'long')) AS valid_category,
  min(length_of_stay) AS min_los, max(length_of_stay) AS max_los
FROM f"""

CHECK_QUARANTINE_SQL = f"""WITH {BRONZE_CTE}
SELECT 'QUARANTINE_SUMMARY' AS check_id, quarantine_reason, count(*) AS quarantine_count,
  {pct('count(*)', '(SELECT count(*) FROM bronze)')} AS quarantine_rate_pct,
  {RUN_TS} AS first_quarantine, {RUN_TS} AS last_quarantine
FROM tagged WHERE quarantine_reason IS NOT NULL GROUP BY quarantine_reason"""

CHECK_READMISSION_TOTALS_SQL = f"""WITH {SCORED_CTE}, {_GOLD}
SELECT 'READMISSION_METRICS' AS check_id, count(*) AS total_records,
  CAST(sum(readmissions_30d) AS BIGINT) AS total_30d_readmissions,
  CAST(sum(readmissions_90d) AS BIGINT) AS total_90d_readmissions,
  {pct('sum(readmissions_30d)', 'count(*)')} AS readmission_rate_30d_pct,
  {pct('sum(readmissions_90d)', 'count(*)')} AS readmission_rate_90d_pct,
  {round2('avg(avg_los)')} AS avg_length_of_stay,
  {round2('avg(avg_risk_score)')} AS avg_risk_score
FROM gold"""

CHECK_HOSPITAL_METRICS_SQL = f"""WITH {SCORED_CTE}, {_HOSP}
SELECT 'HOSPITAL_METRICS_CHECK' AS check_id, hospital, total_encounters, readmissions_30d,
  readmissions_90d, readmission_rate_30d AS readmission_rate_pct,
  {round2('avg_los')} AS avg_los, {round2('avg_risk_score')} AS avg_risk_score
FROM hm ORDER BY readmission_rate_30d DESC, hospital ASC NULLS LAST LIMIT 10"""

CHECK_RISK_DISTRIBUTION_SQL = f"""WITH {SCORED_CTE}, {_GOLD},
banded AS (
  SELECT *, CASE WHEN avg_risk_score < 20 THEN 'LOW' WHEN avg_risk_score < 40 THEN 'MEDIUM'
                 ELSE 'HIGH' END AS band
  FROM gold
)
SELECT 'RISK_SCORE_DISTRIBUTION' AS check_id, band AS risk_category, count(*) AS patient_count,
  {pct('count(*)', '(SELECT count(*) FROM gold)')} AS percentage,
  {round2('avg(avg_risk_score)')} AS avg_score,
  min(avg_risk_score) AS min_score, max(avg_risk_score) AS max_score
FROM banded GROUP BY band"""

CHECK_AGGREGATE_CONSISTENCY_SQL = f"""WITH {SCORED_CTE}, {_GOLD}
SELECT 'AGGREGATE_CONSISTENCY' AS check_id, count(*) AS gold_records,
  count(DISTINCT patient_mrn) AS unique_patients,
  count(*) FILTER (WHERE total_encounters = 0) AS zero_encounters,
  count(*) FILTER (WHERE readmissions_30d > total_encounters) AS data_integrity_issues
FROM gold"""

CHECK_FILE_LAYOUT_SQL = """
SELECT 'OPTIMIZATION_METRICS' AS check_id, table_name, file_count, avg_file_size_mb,
  total_size_gb, timezone('UTC', optimization_timestamp) AS optimization_timestamp
FROM table_statistics
WHERE table_name IN ('silver.encounters', 'gold.readmission_metrics', 'gold.hospital_metrics')
ORDER BY optimization_timestamp DESC"""

CHECK_ENCOUNTER_REFS_SQL = f"""WITH {SCORED_CTE}, {_GOLD}
SELECT 'MISSING_ENCOUNTER_REFS' AS check_id, count(*) AS gold_records_missing_encounters
FROM gold g
WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.patient_mrn = g.patient_mrn)"""

CHECK_PARTITION_SIZES_SQL = f"""WITH {SCORED_CTE}, {_GOLD},
sizes AS (
  SELECT 'silver.encounters' AS table_name, count(*) AS record_count,
    count(DISTINCT ingestion_date) AS partition_count FROM silver
  UNION ALL
  SELECT 'gold.readmission_metrics', count(*), count(DISTINCT metric_date) FROM gold
)
SELECT 'TABLE_SIZE_ANALYSIS' AS check_id, table_name, record_count, partition_count,
  {ratio('record_count', 'partition_count', 0)} AS records_per_partition
FROM sizes WHERE record_count > 0"""

CHECK_SENSITIVE_TAGS_SQL = """
SELECT 'PII_TAGGING_VALIDATION' AS check_id, table_name, column_name, data_classification,
  count(*) AS records_with_classification
FROM column_metadata WHERE data_classification IN ('PII', 'PHI', 'SENSITIVE')
GROUP BY ALL"""

CHECK_ACCESS_AUDIT_SQL = f"""
SELECT 'DATA_ACCESS_AUDIT' AS check_id, accessed_table, user_name, access_type,
  count(*) AS access_count, min(timezone('UTC', access_timestamp)) AS first_access,
  max(timezone('UTC', access_timestamp)) AS last_access
FROM audit_logs
WHERE timezone('UTC', access_timestamp) > {RUN_TS} - INTERVAL 7 DAY
  AND starts_with(accessed_table, 'gold.')
GROUP BY ALL ORDER BY access_count DESC"""

HEALTH_SUMMARY_SQL = f"""WITH {SCORED_CTE}, {_GOLD}
SELECT 'PIPELINE_HEALTH_SUMMARY' AS metric,
  (SELECT count(*) FROM bronze) AS bronze_records,
  (SELECT count(DISTINCT patient_mrn) FROM bronze) AS bronze_patients,
  (SELECT count(*) FROM silver) AS silver_records,
  (SELECT count(DISTINCT patient_mrn) FROM silver) AS silver_patients,
  {pct('(SELECT count(*) FROM silver)', '(SELECT count(*) FROM bronze)')} AS silver_pass_rate_pct,
  (SELECT count(*) FROM gold) AS gold_records,
  {round2('(SELECT avg(readmission_rate_30d) FROM gold)')} AS gold_readmission_rate_pct"""


# ------------------------------------------------------------ patient history


def history_ctes(before: str | None = None) -> str:
    """Observations per patient and arrival day, and their type 2 versions."""
    cut = f"WHERE day < DATE '{before}'" if before else ""
    return f"""
obs_all AS (
  SELECT patient_mrn, day, hospital FROM (
    SELECT patient_mrn, CAST(received_at AS DATE) AS day, hospital,
      row_number() OVER (PARTITION BY patient_mrn, CAST(received_at AS DATE)
                         ORDER BY admission_date DESC, encounter_id DESC) AS rn
    FROM silver WHERE patient_mrn IS NOT NULL
  ) WHERE rn = 1
),
obs AS (SELECT * FROM obs_all {cut}),
prev AS (
  SELECT *, lag(hospital) OVER w AS prev_hospital, row_number() OVER w AS pos
  FROM obs WINDOW w AS (PARTITION BY patient_mrn ORDER BY day)
),
opened AS (
  SELECT patient_mrn, hospital, day AS effective_date FROM prev
  WHERE pos = 1 OR hospital IS DISTINCT FROM prev_hospital
),
history AS (
  SELECT patient_mrn, hospital, effective_date AS ingestion_date, effective_date,
    lead(effective_date) OVER (PARTITION BY patient_mrn ORDER BY effective_date) AS end_date,
    lead(effective_date) OVER (PARTITION BY patient_mrn ORDER BY effective_date) IS NULL AS is_current
  FROM opened
)"""


HISTORY_MERGE_DAY = "2024-07-01"

PATIENT_HISTORY_SQL = f"WITH {SILVER_CTE}, {history_ctes()} SELECT * FROM history"

_CHANGES = f"""changes AS (
  SELECT b.patient_mrn, b.hospital, DATE '{HISTORY_MERGE_DAY}' AS effective_date,
    CASE WHEN NOT EXISTS (SELECT 1 FROM history h WHERE h.patient_mrn = b.patient_mrn)
         THEN 'new' ELSE 'changed' END AS change_type
  FROM obs_all b
  WHERE b.day = DATE '{HISTORY_MERGE_DAY}'
    AND NOT EXISTS (
      SELECT 1 FROM history h
      WHERE h.patient_mrn = b.patient_mrn AND h.is_current
        AND h.hospital IS NOT DISTINCT FROM b.hospital)
)"""

PATIENT_HISTORY_CHANGES_SQL = (
    f"WITH {SILVER_CTE}, {history_ctes(HISTORY_MERGE_DAY)}, {_CHANGES} SELECT * FROM changes"
)

PATIENT_HISTORY_MERGE_SQL = f"""WITH {SILVER_CTE}, {history_ctes(HISTORY_MERGE_DAY)}, {_CHANGES}
SELECT h.patient_mrn, h.hospital, h.ingestion_date, h.effective_date,
  CASE WHEN h.is_current AND c.patient_mrn IS NOT NULL THEN DATE '{HISTORY_MERGE_DAY}'
       ELSE h.end_date END AS end_date,
  CASE WHEN h.is_current AND c.patient_mrn IS NOT NULL THEN false ELSE h.is_current END AS is_current
FROM history h LEFT JOIN changes c ON h.patient_mrn = c.patient_mrn
UNION ALL
SELECT patient_mrn, hospital, effective_date, effective_date, CAST(NULL AS DATE), true
FROM changes"""

CHECK_SCD2_SQL = f"""WITH {SILVER_CTE}, {history_ctes()}
SELECT 'SCD_TYPE2_VALIDATION' AS check_id, count(*) AS total_patient_records,
  count(*) FILTER (WHERE is_current) AS current_records,
  count(*) FILTER (WHERE NOT is_current) AS historical_records,
  count(DISTINCT patient_mrn) AS unique_patients,
  count(*) FILTER (WHERE is_current AND end_date IS NOT NULL) AS data_quality_issues
FROM history"""

CHECK_PATIENT_REFS_SQL = f"""WITH {SILVER_CTE}, {history_ctes()}
SELECT 'MISSING_PATIENT_REFS' AS check_id,
  count(DISTINCT patient_mrn) AS encounters_with_missing_patients
FROM silver s
WHERE patient_mrn IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM history h WHERE h.patient_mrn = s.patient_mrn AND h.is_current)"""


# ------------------------------------------------------------- profiles


_BRONZE_COLS = (
    "encounter_id", "patient_mrn", "admission_date", "discharge_date", "diagnosis", "hospital",
    "primary_provider", "source_file", "received_at", "ingestion_timestamp", "ingestion_date",
    "data_quality_flag", "ingestion_batch_id", "year", "month", "day",
)

NULL_PROFILE_SQL = f"""WITH {BRONZE_CTE},
counts AS (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM bronze"
      for c in _BRONZE_COLS)}
)
SELECT column_name, null_count FROM counts WHERE null_count > 0"""

MEASURE_SUMMARY_SQL = f"""WITH {SCORED_CTE}, {_GOLD}
SELECT 'length_of_stay' AS measure, count(length_of_stay) AS n,
  avg(CAST(length_of_stay AS DOUBLE)) AS mean, stddev_samp(CAST(length_of_stay AS DOUBLE)) AS stddev,
  CAST(min(length_of_stay) AS DOUBLE) AS min_value, CAST(max(length_of_stay) AS DOUBLE) AS max_value
FROM silver
UNION ALL
SELECT 'avg_risk_score', count(avg_risk_score), avg(avg_risk_score), stddev_samp(avg_risk_score),
  min(avg_risk_score), max(avg_risk_score)
FROM gold"""

QUALITY_SUMMARY_SQL = f"""WITH {BRONZE_CTE},
c AS (
  SELECT (SELECT count(*) FROM encounters) AS initial_records,
    (SELECT count(*) FROM bronze) AS bronze_records,
    (SELECT count(*) FROM tagged WHERE quarantine_reason = 'missing_required_fields') AS missing_required_fields,
    (SELECT count(*) FROM tagged WHERE quarantine_reason = 'invalid_date_logic') AS invalid_date_logic,
    (SELECT count(*) FROM tagged WHERE quarantine_reason IS NULL) AS clean_records
)
SELECT initial_records, bronze_records, initial_records - bronze_records AS duplicates_removed,
  missing_required_fields, invalid_date_logic, clean_records,
  {pct('clean_records', 'initial_records')} AS pass_rate_pct
FROM c"""

QUARANTINE_BY_HOSPITAL_SQL = f"""WITH {BRONZE_CTE}
SELECT hospital, count(*) AS total_rows,
  count(*) FILTER (WHERE quarantine_reason = 'missing_required_fields') AS missing_required_fields,
  count(*) FILTER (WHERE quarantine_reason = 'invalid_date_logic') AS invalid_date_logic,
  count(*) FILTER (WHERE quarantine_reason IS NULL) AS clean_rows,
  {pct("count(*) FILTER (WHERE quarantine_reason IS NULL)", 'count(*)')} AS pass_rate_pct
FROM tagged GROUP BY hospital"""

ARRIVAL_LATENCY_SQL = """
WITH raw AS (
  SELECT encounter_id, patient_mrn, admission_date, discharge_date, diagnosis, hospital,
    primary_provider, source_file, timezone('UTC', received_at) AS received_at
  FROM encounters WHERE encounter_id IS NOT NULL
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY received_at ASC NULLS LAST,
      patient_mrn DESC NULLS LAST, admission_date DESC NULLS LAST,
      discharge_date DESC NULLS LAST, diagnosis DESC NULLS LAST, hospital DESC NULLS LAST,
      primary_provider DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM raw
  ) WHERE rn = 1
),
corrected AS (
  SELECT encounter_id FROM (
    SELECT DISTINCT encounter_id, patient_mrn, admission_date, discharge_date, diagnosis,
      hospital, primary_provider FROM raw
  ) GROUP BY encounter_id HAVING count(*) > 1
),
delays AS (
  SELECT f.hospital, f.encounter_id,
    CAST(date_diff('day',
      CASE WHEN discharge_date IS NULL OR discharge_date < admission_date THEN admission_date
           ELSE discharge_date END,
      CAST(received_at AS DATE)) AS INTEGER) AS delay_days,
    c.encounter_id IS NOT NULL AS is_corrected
  FROM firsts f LEFT JOIN corrected c ON f.encounter_id = c.encounter_id
)
SELECT hospital, count(*) AS first_deliveries,
  count(*) FILTER (WHERE delay_days > 7) AS late_deliveries,
  CASE WHEN count(*) > 0 THEN CAST((2 * CAST(count(*) FILTER (WHERE delay_days > 7) AS HUGEINT)
    * 10000 + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DOUBLE) / 100.0 END AS late_pct,
  max(delay_days) AS max_delay_days,
  count(*) FILTER (WHERE is_corrected) AS corrections
FROM delays WHERE delay_days IS NOT NULL GROUP BY hospital"""

LAYER_SUMMARY_SQL = f"""WITH {SCORED_CTE}, {_GOLD}, {_HOSP}, {history_ctes()},
diag AS (SELECT DISTINCT diagnosis, hospital FROM silver)
SELECT 'bronze_encounters' AS table_name, (SELECT count(*) FROM bronze) AS row_count, 16 AS column_count
UNION ALL SELECT 'bronze_labs', (SELECT count(*) FROM bronze_labs), 14
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM tagged WHERE quarantine_reason IS NOT NULL), 18
UNION ALL SELECT 'silver_encounters', (SELECT count(*) FROM silver), 22
UNION ALL SELECT 'patient_history', (SELECT count(*) FROM history), 6
UNION ALL SELECT 'patient_metrics', (SELECT count(*) FROM gold), 10
UNION ALL SELECT 'hospital_metrics', (SELECT count(*) FROM hm), 9
UNION ALL SELECT 'diagnosis_metrics', (SELECT count(*) FROM diag), 8"""


# ------------------------------------------------------------------- labs

_RANGE = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)\s*$"

_RATED = f"""rated AS (
  SELECT *, CASE WHEN regexp_matches(reference_range, '{_RANGE}') AND result_value IS NOT NULL
    THEN result_value < CAST(regexp_extract(reference_range, '{_RANGE}', 1) AS DOUBLE)
      OR result_value > CAST(regexp_extract(reference_range, '{_RANGE}', 2) AS DOUBLE)
    END AS abnormal
  FROM bronze_labs
)"""

ABNORMAL_LABS_PER_STAY_SQL = f"""WITH {BRONZE_LABS_CTE}, {_RATED}
SELECT encounter_id, count(*) AS lab_count,
  count(*) FILTER (WHERE abnormal) AS abnormal_count,
  count(*) FILTER (WHERE abnormal IS NULL) AS unrated_count
FROM rated WHERE encounter_id IS NOT NULL GROUP BY encounter_id"""

ABNORMAL_RATE_BY_TEST_SQL = f"""WITH {BRONZE_LABS_CTE}, {_RATED}
SELECT lower(trim(test_name)) AS test_key, count(*) AS results,
  count(*) FILTER (WHERE abnormal IS NOT NULL) AS rated,
  count(*) FILTER (WHERE abnormal) AS abnormal,
  {pct("count(*) FILTER (WHERE abnormal)", "count(*) FILTER (WHERE abnormal IS NOT NULL)")} AS abnormal_pct
FROM rated GROUP BY 1"""

ORPHAN_LABS_SQL = f"""WITH {BRONZE_CTE}, {BRONZE_LABS_CTE}
SELECT lab_id, encounter_id, test_name, test_date, received_at FROM bronze_labs l
WHERE encounter_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM bronze b WHERE b.encounter_id = l.encounter_id)"""


# ----------------------------------------------------------- JSON feed, rules

_TEXT = ("encounter_id", "patient_mrn", "diagnosis", "hospital", "primary_provider")
_DATES = ("admission_date", "discharge_date")

_MSG_TAGGED = f"""{_DOCS},
typed AS (
  SELECT *, CASE
    WHEN {" OR ".join(f"json_type(payload, '$.{f}') NOT IN ('VARCHAR', 'NULL')" for f in _TEXT)}
      THEN 'bad_type'
    WHEN {" OR ".join(
        f"(json_type(payload, '$.{f}') IS NOT NULL AND json_type(payload, '$.{f}') <> 'NULL' "
        f"AND NOT coalesce({_DATE_OK.format(f=f)}, false))" for f in _DATES)}
      THEN 'bad_date'
  END AS reject_reason
  FROM docs
)"""

PARSE_ENCOUNTER_MESSAGES_SQL = f"""WITH {_MSG_TAGGED}
SELECT message_id, timezone('UTC', received_at) AS received_at, source_system,
  payload ->> '$.encounter_id' AS encounter_id, payload ->> '$.patient_mrn' AS patient_mrn,
  CAST(payload ->> '$.admission_date' AS DATE) AS admission_date,
  CAST(payload ->> '$.discharge_date' AS DATE) AS discharge_date,
  payload ->> '$.diagnosis' AS diagnosis, payload ->> '$.hospital' AS hospital,
  payload ->> '$.primary_provider' AS primary_provider
FROM typed WHERE reject_reason IS NULL"""

QUARANTINE_ENCOUNTER_MESSAGES_SQL = f"""WITH {_MSG_TAGGED}
SELECT message_id, timezone('UTC', received_at) AS received_at, source_system, payload,
  reject_reason, {RUN_TS} AS quarantine_timestamp
FROM typed WHERE reject_reason IS NOT NULL
UNION ALL
SELECT message_id, timezone('UTC', received_at), source_system, payload, 'malformed_json',
  {RUN_TS}
FROM encounter_messages
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'"""

APPLY_QUALITY_RULES_SQL = f"""WITH {BRONZE_CTE},
r AS (
  SELECT encounter_id, patient_mrn, received_at,
    list_filter([
      CASE WHEN patient_mrn IS NULL OR encounter_id IS NULL OR admission_date IS NULL
                OR diagnosis IS NULL THEN 'required_fields' END,
      CASE WHEN NOT coalesce(discharge_date >= admission_date, false) THEN 'date_logic' END
    ], lambda x: x IS NOT NULL) AS failed_rules
  FROM bronze
)
SELECT encounter_id, patient_mrn, received_at, failed_rules, failed_rules[1] AS failed_rule,
  len(failed_rules) = 0 AS passed
FROM r"""


# --------------------------------------------------------- daily refresh

REFRESH_TS = "2024-06-30 23:59:59"
REFRESH_CUTOFF = "2024-07-01 00:00:00"

DAILY_REFRESH_SQL = (
    f"WITH {pipeline_ctes(REFRESH_TS, REFRESH_CUTOFF)['scored']} "
    f"{_metrics('hospital', f'TIMESTAMP {chr(39)}{REFRESH_TS}{chr(39)}')}"
)

INCREMENT_FROM, INCREMENT_TO = "2024-07-01 00:00:00", "2024-08-01 00:00:00"


def _stay_states(arrived_before: str) -> str:
    return f"""WITH {pipeline_ctes(arrived_before, arrived_before)['scored']}
  SELECT encounter_id, s.patient_mrn, s.hospital, s.diagnosis, s.admission_date, s.discharge_date,
    v.lab_count, readmitted_30d, readmitted_90d, base_risk_score
  FROM scored s JOIN silver v USING (encounter_id)"""


_STATE = """patient_mrn, hospital, diagnosis, admission_date, discharge_date, lab_count,
  readmitted_30d, readmitted_90d, base_risk_score"""

# The difference of two full builds.
INCREMENTAL_REFRESH_SQL = f"""WITH before AS ({_stay_states(INCREMENT_FROM)}),
after AS ({_stay_states(INCREMENT_TO)}),
moved AS (
  SELECT *, 'after' AS side FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
  UNION ALL
  SELECT *, 'before' FROM (SELECT * FROM before WHERE encounter_id NOT IN (SELECT encounter_id FROM after))
)
SELECT encounter_id, CASE WHEN side = 'before' THEN 'removed'
    WHEN encounter_id IN (SELECT encounter_id FROM before) THEN 'changed' ELSE 'added' END AS change_type, {_STATE}
FROM moved"""


# ------------------------------------------------------------- streams

STREAM_ENCOUNTER_INGEST_SQL = f"WITH {BRONZE_CTE} SELECT {_ENC_RAW} FROM bronze"

STREAM_LAB_INGEST_SQL = f"WITH {BRONZE_LABS_CTE} SELECT {_LAB_RAW} FROM bronze_labs"

STREAM_ENCOUNTER_MESSAGES_SQL = f"""WITH parsed AS ({PARSE_ENCOUNTER_MESSAGES_SQL})
SELECT encounter_id, patient_mrn, admission_date, discharge_date, diagnosis, hospital,
  primary_provider, message_id, received_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY encounter_id, CASE WHEN encounter_id IS NULL THEN message_id END
    ORDER BY received_at DESC NULLS LAST, message_id DESC) AS rn
  FROM parsed
) WHERE rn = 1"""

THRESHOLD_ALERTS_SQL = f"""WITH {BRONZE_CTE},
q AS (SELECT {pct('(SELECT count(*) FROM tagged WHERE quarantine_reason IS NULL)',
                  '(SELECT count(*) FROM encounters)')} AS pass_rate,
             {pct('(SELECT count(*) FROM tagged WHERE quarantine_reason IS NOT NULL)',
                  '(SELECT count(*) FROM bronze)')} AS q_rate),
l AS (SELECT max(query_time_ms) / 1000 AS latency FROM query_logs
      WHERE contains(query_text, 'WHERE patient_mrn')
        AND execution_date > CAST({RUN_TS} AS DATE) - INTERVAL 1 DAY)
SELECT 'quality_pass_rate' AS metric_name, pass_rate AS value, 95.0 AS limit_value,
  CASE WHEN pass_rate IS NOT NULL THEN pass_rate >= 95.0 END AS passed FROM q
UNION ALL
SELECT 'quarantine_rate', q_rate, 5.0, CASE WHEN q_rate IS NOT NULL THEN q_rate < 5.0 END FROM q
UNION ALL
SELECT 'query_latency_sec', latency, 30.0, CASE WHEN latency IS NOT NULL THEN latency <= 30.0 END
FROM l"""


LOOKUP_PATIENT = "MRN0000000000"

PATIENT_LOOKUP_SQL = f"""WITH {SCORED_CTE}, {_GOLD}
SELECT 'silver_encounters' AS table_name,
  (SELECT count(*) FROM silver WHERE patient_mrn = '{LOOKUP_PATIENT}') AS row_count
UNION ALL
SELECT 'patient_metrics', (SELECT count(*) FROM gold WHERE patient_mrn = '{LOOKUP_PATIENT}')"""


SPLIT_UNKNOWN_PATIENTS_SQL = f"""WITH {SILVER_CTE}
SELECT encounter_id, s.patient_mrn,
  EXISTS (SELECT 1 FROM patients p WHERE p.patient_mrn = s.patient_mrn) AS registered
FROM silver s"""

PATIENT_HISTORY_MULTI_SQL = f"""WITH {SILVER_CTE},
obs AS (
  SELECT patient_mrn, day, hospital, primary_provider FROM (
    SELECT patient_mrn, CAST(received_at AS DATE) AS day, hospital, primary_provider,
      row_number() OVER (PARTITION BY patient_mrn, CAST(received_at AS DATE)
                         ORDER BY admission_date DESC, encounter_id DESC) AS rn
    FROM silver WHERE patient_mrn IS NOT NULL
  ) WHERE rn = 1
),
prev AS (
  SELECT *, lag(hospital) OVER w AS prev_hospital, lag(primary_provider) OVER w AS prev_provider,
    row_number() OVER w AS pos
  FROM obs WINDOW w AS (PARTITION BY patient_mrn ORDER BY day)
),
opened AS (
  SELECT patient_mrn, hospital, primary_provider, day AS effective_date FROM prev
  WHERE pos = 1 OR hospital IS DISTINCT FROM prev_hospital
     OR primary_provider IS DISTINCT FROM prev_provider
)
SELECT row_number() OVER (ORDER BY patient_mrn, effective_date) AS history_key,
  patient_mrn, hospital, primary_provider, effective_date,
  lead(effective_date) OVER (PARTITION BY patient_mrn ORDER BY effective_date) AS end_date,
  lead(effective_date) OVER (PARTITION BY patient_mrn ORDER BY effective_date) IS NULL AS is_current
FROM opened"""


LAB_TREND_PER_STAY_SQL = f"""WITH {BRONZE_LABS_CTE},
v AS (
  SELECT *,
    row_number() OVER (PARTITION BY encounter_id, test_name
      ORDER BY test_date IS NULL, test_date, received_at, lab_id) AS first_pos,
    row_number() OVER (PARTITION BY encounter_id, test_name
      ORDER BY test_date IS NULL DESC, test_date DESC, received_at DESC, lab_id DESC) AS last_pos
  FROM bronze_labs WHERE encounter_id IS NOT NULL AND result_value IS NOT NULL
)
SELECT encounter_id, test_name, count(*) AS results,
  max(result_value) FILTER (WHERE first_pos = 1) AS first_value,
  max(result_value) FILTER (WHERE last_pos = 1) AS last_value,
  min(result_value) AS min_value, max(result_value) AS max_value
FROM v GROUP BY encounter_id, test_name"""

READMISSION_BY_PROVIDER_SQL = f"""WITH {SCORED_CTE}
SELECT s2.primary_provider, count(*) AS total_encounters,
  count(DISTINCT sc.patient_mrn) AS unique_patients,
  CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  CAST(sum(readmitted_90d) AS BIGINT) AS readmissions_90d,
  {pct('sum(readmitted_30d)', 'count(*)')} AS readmission_rate_30d,
  {pct('sum(readmitted_90d)', 'count(*)')} AS readmission_rate_90d
FROM scored sc JOIN silver s2 ON sc.encounter_id = s2.encounter_id
GROUP BY s2.primary_provider"""


HISTORY_AS_OF_SQL = f"""WITH {SILVER_CTE}, {history_ctes()}
SELECT patient_mrn, hospital, effective_date, end_date FROM history
WHERE effective_date <= DATE '{HISTORY_MERGE_DAY}'
  AND (end_date IS NULL OR end_date > DATE '{HISTORY_MERGE_DAY}')"""


# ------------------------------------------------------------- episodes

_EPISODES = f"""{SCORED_CTE},
marked AS (
  SELECT *, coalesce(admission_date > max(discharge_date) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM scored WINDOW w AS (PARTITION BY patient_mrn ORDER BY admission_date, discharge_date, encounter_id)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (
    PARTITION BY patient_mrn ORDER BY admission_date, discharge_date, encounter_id) AS episode,
  FROM marked
),
last_stays AS (
  SELECT patient_mrn, episode, hospital AS discharge_hospital FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_mrn, episode
      ORDER BY discharge_date DESC, admission_date DESC, encounter_id DESC) AS rn FROM numbered) WHERE rn = 1
),
merged AS (
  SELECT patient_mrn, episode, min(admission_date) AS episode_start, max(discharge_date) AS episode_end,
    count(*) AS stays, count(DISTINCT hospital) AS hospitals, max(base_risk_score) AS max_risk_score
  FROM numbered GROUP BY patient_mrn, episode
),
gaps AS (
  SELECT *, CAST(date_diff('day', episode_end,
    lead(episode_start) OVER (PARTITION BY patient_mrn ORDER BY episode_start)) AS INTEGER) AS days_to_next_episode
  FROM merged
),
episodes AS (
  SELECT patient_mrn, episode_start, episode_end, stays, hospitals, discharge_hospital, max_risk_score,
    days_to_next_episode, CASE WHEN days_to_next_episode <= 30 THEN 1 ELSE 0 END AS readmitted_30d,
    CASE WHEN days_to_next_episode <= 90 THEN 1 ELSE 0 END AS readmitted_90d
  FROM gaps JOIN last_stays USING (patient_mrn, episode)
)"""

CARE_EPISODES_SQL = f"WITH {_EPISODES} SELECT * FROM episodes"

EXCESS_READMISSIONS_SQL = f"""WITH {_EPISODES},
chances AS (SELECT max_risk_score, avg(readmitted_30d) AS chance FROM episodes GROUP BY max_risk_score)
SELECT discharge_hospital, count(*) AS episodes, CAST(sum(readmitted_30d) AS BIGINT) AS readmissions_30d,
  sum(chance) AS expected_30d,
  CASE WHEN sum(chance) > 0 THEN sum(readmitted_30d) / sum(chance) END AS excess_ratio
FROM episodes JOIN chances USING (max_risk_score) GROUP BY discharge_hospital"""

TIME_TO_READMISSION_SQL = f"""WITH {_EPISODES},
followed AS (
  SELECT max_risk_score, days_to_next_episode AS back, coalesce(days_to_next_episode,
    date_diff('day', episode_end, (SELECT max(episode_start) FROM episodes))) AS time
  FROM episodes
),
days AS (
  SELECT max_risk_score, d AS day, count(*) FILTER (WHERE time >= d) AS at_risk,
    count(*) FILTER (WHERE back = d) AS readmitted
  FROM followed, range(1, 91) AS r(d) GROUP BY max_risk_score, d
)
SELECT max_risk_score, CAST(day AS INTEGER) AS day, at_risk, readmitted,
  1 - product(1 - readmitted / at_risk) OVER (PARTITION BY max_risk_score ORDER BY day) AS readmission_probability
FROM days WHERE at_risk > 0"""


# ------------------------------------------------- feeds, names and extracts

COMBINE_ADMISSION_FEEDS_SQL = f"""WITH {BRONZE_CTE}, parsed AS ({PARSE_ENCOUNTER_MESSAGES_SQL}),
versions AS (
  SELECT 'files' AS feed, 0 AS message_id, encounter_id, patient_mrn, hospital, diagnosis, admission_date,
    discharge_date, received_at FROM bronze
  UNION ALL
  SELECT 'messages', message_id, encounter_id, patient_mrn, hospital, diagnosis, admission_date, discharge_date,
    received_at FROM parsed
),
valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY received_at DESC, feed, message_id DESC) AS rn
    FROM versions)
  WHERE rn = 1 AND {_REASON} IS NULL AND patient_mrn IN (SELECT patient_mrn FROM patients)
),
followed AS (
  SELECT *, lead(encounter_id) OVER w AS next_encounter_id, lead(feed) OVER w AS next_feed,
    CAST(date_diff('day', discharge_date, lead(admission_date) OVER w) AS INTEGER) AS days_to_next_admission
  FROM valid WINDOW w AS (PARTITION BY patient_mrn ORDER BY admission_date, discharge_date, encounter_id)
)
SELECT encounter_id, feed, patient_mrn, hospital, diagnosis, admission_date, discharge_date, next_encounter_id,
  next_feed, days_to_next_admission, CASE WHEN days_to_next_admission <= 30 THEN 1 ELSE 0 END AS readmitted_30d,
  CASE WHEN days_to_next_admission <= 90 THEN 1 ELSE 0 END AS readmitted_90d
FROM followed"""

FOLLOW_UP_DAY = "DATE '2024-07-01'"

FOLLOW_UP_WORKLIST_SQL = f"""WITH {pipeline_ctes(arrived_before="2024-07-02 00:00:00")['scored']},
placed AS (
  SELECT s.*, v.primary_provider,
    row_number() OVER (PARTITION BY s.patient_mrn ORDER BY s.admission_date DESC, s.discharge_date DESC, encounter_id DESC) AS rn,
    count(*) FILTER (WHERE s.discharge_date BETWEEN {FOLLOW_UP_DAY} - 365 AND {FOLLOW_UP_DAY})
      OVER (PARTITION BY s.patient_mrn) AS stays_past_year
  FROM scored s JOIN silver v USING (encounter_id)
)
SELECT patient_mrn, encounter_id, hospital, primary_provider, discharge_date,
  CAST(date_diff('day', discharge_date, {FOLLOW_UP_DAY}) AS INTEGER) AS days_since_discharge,
  base_risk_score, risk_category, stays_past_year
FROM placed p
WHERE rn = 1 AND discharge_date BETWEEN {FOLLOW_UP_DAY} - 30 AND {FOLLOW_UP_DAY} AND risk_category <> 'low'
  AND NOT EXISTS (SELECT 1 FROM bronze b WHERE b.patient_mrn = p.patient_mrn AND b.discharge_date IS NULL
    AND b.admission_date >= p.discharge_date)"""
