"""Approximate percentiles stay within the promised rank error."""

from __future__ import annotations

import math
from datetime import date, datetime

from caretrail.operators.checks import check_query_latency


def _within(values, p, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.001 * n + 1 for r in ranks)


def test_latency_check_selection_and_rank_error(spark):
    # Query texts are made up for the test.
    run_ts = datetime(2025, 3, 31, 23, 59, 59)
    rows = [(i, "SELECT * FROM s WHERE patient_mrn = 'X'", float(i), date(2025, 3, 31), "u") for i in range(1, 401)]
    rows += [
        (1001, "select * from s where patient_mrn = 'X'", 9e9, date(2025, 3, 31), "u"),
        (1002, "SELECT * FROM s WHERE  patient_mrn = 'X'", 9e9, date(2025, 3, 31), "u"),
        (1003, "SELECT * FROM s WHERE patient_mrn = 'X'", 9e9, date(2025, 3, 30), "u"),
        (1004, "SELECT * FROM s WHERE patient_mrn = 'X'", None, date(2025, 3, 31), "u"),
    ]
    df = spark.createDataFrame(
        rows, "query_id bigint, query_text string, query_time_ms double, execution_date date, user_name string"
    )
    row = check_query_latency(df, run_ts).first()
    assert row.result_count == 401
    values = [float(i) for i in range(1, 401)]
    assert _within(values, 0.5, row.median_time_ms)
    assert _within(values, 0.95, row.p95_time_ms)
    assert _within(values, 0.99, row.p99_time_ms)
