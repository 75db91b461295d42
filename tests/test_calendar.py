"""The one-branch calendar equals the calendar of spine days left-joined to the aggregate."""

from __future__ import annotations

import datetime as dt

from compare import assert_frames_equal
from pyspark.sql import functions as F

from wearscore.operators.daily import calendar, calendar_days


def test_calendar_days_equals_join(spark):
    d = dt.date
    # Made-up daily rows: gaps, days outside the spine range, a null day,
    # a key without spine days, and one-day and adjacent-day ranges.
    rows = [
        ("a", d(2026, 3, 1), 1.0, True),
        ("a", d(2026, 3, 4), 2.0, False),
        ("a", d(2026, 3, 7), 3.0, True),
        ("a", d(2026, 3, 9), 4.0, False),
        ("a", d(2026, 2, 20), 5.0, False),
        ("a", None, 6.0, True),
        ("b", d(2026, 3, 2), None, True),
        ("c", d(2026, 3, 5), 7.0, False),
        ("e", d(2026, 3, 10), 8.0, True),
        ("e", d(2026, 3, 11), 9.0, True),
        ("e", d(2026, 3, 12), 10.0, False),
    ]
    wide = spark.createDataFrame(rows, "user_id string, day date, x double, has_spine boolean")
    got = calendar_days(wide)
    spine = calendar(wide.filter(F.col("has_spine") & F.col("day").isNotNull()).select("user_id", "day"))
    want = spine.join(wide, ["user_id", "day"], "left")
    assert assert_frames_equal(got, want, ["user_id", "day"]) == 7 + 1 + 2
