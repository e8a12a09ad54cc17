"""Pseudonyms of dates and of very long values.  All personal data are made up."""

from __future__ import annotations

import time
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from caretrail.llm import pseudonyms

DAYS = [date(1900, 1, 1) + timedelta(days=n) for n in range(73_049)]


@pytest.mark.parametrize("notations", [["%Y-%m-%d"], ["%m/%d/%Y", "%d/%m/%Y"]])
def test_all_dates_stay_different(spark, notations):
    written = sorted({d.strftime(n) for d in DAYS for n in notations})
    texts = spark.createDataFrame([(" ".join(written[k : k + 400]),) for k in range(0, len(written), 400)], "text string")
    rows = pseudonyms.pseudonymise(texts.repartition(8), "key").collect()
    new = [d for r in rows for d in r.text.split(" ")]
    assert len(new) == len(written) and set(new) == set(written)
    assert sum(r.n_replaced for r in rows) > 0.99 * len(written)


def test_very_long_values(spark):
    """Each is a megabyte of what begins like personal data."""
    n = 1_000_000
    texts = ["a@b" + ".c1" * (n // 3), "token=" + "aB3" * (n // 3), "x" * n + "@mail.example", "1.2.3." * (n // 6),
             "password: " + "é" * n, "555-" * (n // 4), "1 " * (n // 2)]
    start = time.time()
    rows = pseudonyms.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").collect()
    got = {r.doc_id: r for r in rows}
    assert all(len(got[k].text) == len(text) for k, text in enumerate(texts))
    assert got[1].text != texts[1] and got[1].text.startswith("token=")
    assert time.time() - start < 60


def test_pieces_of_long_values_are_one_to_one(spark):
    values = spark.range(2000).select(F.concat(F.lit("x-" * 40), F.lpad(F.col("id").cast("string"), 4, "0")).alias("v"))
    new = [r.v for r in values.select(pseudonyms.permute_characters(F.col("v"), "key", F.lit("t")).alias("v")).collect()]
    assert len(set(new)) == 2000 and all(len(v) == 84 and v[1] == "-" for v in new)
