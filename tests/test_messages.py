"""Typing of JSON feed messages; the payloads are made up for the test."""

from __future__ import annotations

from datetime import date, datetime

from caretrail.sources import messages as MSG

TS = datetime(2024, 3, 1, 12, 0, 0)

PAYLOADS = [
    (1, '{"encounter_id": "E1", "patient_mrn": "M1", "admission_date": "2024-02-29", "discharge_date": null}', None),
    (2, '{"encounter_id": "E2", "admission_date": "2023-02-29"}', "bad_date"),
    (3, '{"encounter_id": "E3", "admission_date": "03/29/2023"}', "bad_date"),
    (4, '{"encounter_id": 123, "admission_date": "2024-01-01"}', "bad_type"),
    (5, '{"encounter_id": "E5", "hospital": ["a"]}', "bad_type"),
    (6, '{"encounter_id": "E6", "admission_date": 20240101}', "bad_date"),
    (7, '{"encounter_id": "E7", "diagnosis": "Sep', "malformed_json"),
    (8, "", "malformed_json"),
    (9, None, "malformed_json"),
    (10, '[{"encounter_id": "E10"}]', "malformed_json"),
    (11, '{"encounter_id": "E11"}{"encounter_id": "E12"}', "malformed_json"),
    (12, '{"encounter_id": "E\\u00e9", "hospital": "H\\u00f4pital ", "extra": {"k": 1}}', None),
    (13, '{"encounter_id": "E13", "discharge_date": "not-a-date"}', "bad_date"),
    (14, '{"encounter_id": "E14"}] junk', "malformed_json"),
    (15, '{"encounter_id": "E15"}]', "malformed_json"),
    (16, '{"encounter_id": "E16"}, {"encounter_id": "E17"}', "malformed_json"),
]


def _messages(spark):
    return spark.createDataFrame(
        [(m, TS, "feed", p) for m, p, _ in PAYLOADS],
        "message_id bigint, received_at timestamp, source_system string, payload string",
    )


def test_reject_reasons_and_parsing_partition_the_feed(spark):
    msgs = _messages(spark)
    rejected = {r.message_id: r.reject_reason for r in MSG.rejected_messages(msgs, TS).collect()}
    parsed = {r.message_id: r for r in MSG.parse_messages(msgs).collect()}
    for mid, _payload, reason in PAYLOADS:
        if reason is None:
            assert mid in parsed and mid not in rejected, mid
        else:
            assert rejected.get(mid) == reason, mid
            assert mid not in parsed
    assert parsed[1].admission_date == date(2024, 2, 29)
    assert parsed[1].discharge_date is None
    assert parsed[1].hospital is None
    assert parsed[12].encounter_id == "Eé"
    assert parsed[12].hospital == "Hôpital "


def test_check_types_counts(spark):
    row = MSG.check_types(_messages(spark)).first()
    # Complete objects: every payload but 7 to 11 and 14 to 16.
    assert row.total_records == 8
    assert row.invalid_mrn == 7
    # Valid admission dates only in payloads 1 and 4.
    assert row.invalid_date == 6
