from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplake.functions import times
from tests.odd_shop import INVALID_TIMESTAMPS
from tests.support import evaluate


def test_parses_all_supported_timestamp_formats(spark):
    cases = {
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29 23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "1969-12-31T00:00:00.000001": datetime(1969, 12, 31, 0, 0, 0, 1),
    }
    assert evaluate(spark, times.parse_moment, cases) == list(cases.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *INVALID_TIMESTAMPS,
        " 2024-03-01T10:00:00",
        "2024-03-01T10:00:60",
        "0000-01-01T00:00:00",
    ]
    assert set(evaluate(spark, times.parse_moment, texts)) == {None}


def test_timestamp_in_session_dst_gap_is_not_shifted(spark):
    def apply_conversions(text):
        timestamp = times.parse_moment(text)
        round_trip = times.to_utc_ntz(F.concat(text, F.lit("Z")).cast("timestamp"))
        return F.struct(
            times.format_hour(timestamp), times.hour_start(timestamp), round_trip
        )

    assert evaluate(spark, apply_conversions, ["2024-03-10T02:30:00.000123"]) == [
        ("2024031002", datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 2, 30, 0, 123))
    ]


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    def to_bucket(text):
        return times.time_bucket(times.parse_moment(text), timedelta(minutes=30))

    texts = [
        "1969-12-31T23:59:59.5",
        "1970-01-01T00:00:00",
        "1970-01-01T00:29:59.999999",
    ]
    first, *others = evaluate(spark, to_bucket, [*texts, "1970-01-01T00:30:00"])
    assert [bucket - first for bucket in others] == [1, 1, 2]
