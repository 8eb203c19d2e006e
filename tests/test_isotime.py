"""ISO 8601 parsing against the accepted forms."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newsrate.functions.isotime import parse_iso_time

CASES = {
    "2024-03-05T10:00:00-05:00": datetime(2024, 3, 5, 15, 0),
    "2024-03-05T10:00Z": datetime(2024, 3, 5, 10, 0),
    "20240305T100000": datetime(2024, 3, 5, 10, 0),
    "2024-03-05": datetime(2024, 3, 5),
    "20240305": datetime(2024, 3, 5),
    "2024-W10-2": datetime(2024, 3, 5),
    "2024W102": datetime(2024, 3, 5),
    "2026-03-09T05:21:52.123+00:00": datetime(2026, 3, 9, 5, 21, 52, 123000),
    "2026-03-09T0521+0530": datetime(2026, 3, 8, 23, 51),
    "2026-03-09T05": datetime(2026, 3, 9, 5),
    "2020-W53-5": datetime(2021, 1, 1),
    "2024": None,
    "2024-3-5": None,
    "10:00:00": None,
    "2024-02-30": None,
    "Tue, 05 Mar 2024 10:00:00 GMT": None,
    " 2024-03-05": None,
    "2021-W53-1": None,
    "2026-03-09T24:00": None,
    "yesterday": None,
    "": None,
}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "v string")
    return {r.v: r.ts for r in df.select("v", parse_iso_time(F.col("v")).alias("ts")).collect()}


@pytest.mark.parametrize("value", list(CASES))
def test_value(parsed, value):
    assert parsed[value] == CASES[value]
