import datetime as dt

from pyspark.sql import functions as F

from riskloom.functions import hashed_key, parse_day, parse_instant, ratio_pct, strip_ws, utc_date


def test_date_rule_accepts_three_forms_and_real_days(spark):
    values = [
        ("2025-03-07", dt.date(2025, 3, 7)),
        (" 2025-10-06 ", dt.date(2025, 10, 6)),
        ("2024-12-05T00:00:00-04:00", dt.date(2024, 12, 5)),
        ("05/02/2025", dt.date(2025, 5, 2)),
        ("2025-13-45", None),
        ("2025-02-30", None),
        ("2025-1-05", None),
        ("N/A", None),
        ("", None),
        ("unknown", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "s string")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [e for _, e in values]


def test_instant_is_midnight_utc_or_written_offset(spark):
    df = spark.createDataFrame([("2025-03-07",), ("2024-12-05T00:00:00-04:00",), ("03/07/2025",)], "s string")
    rows = df.select(F.unix_timestamp(parse_instant("s")).alias("t"), utc_date(parse_instant("s")).alias("d")).collect()
    assert rows[0]["t"] == int(dt.datetime(2025, 3, 7, tzinfo=dt.timezone.utc).timestamp())
    assert rows[1]["t"] == int(dt.datetime(2024, 12, 5, 4, tzinfo=dt.timezone.utc).timestamp())
    assert rows[2]["d"] == dt.date(2025, 3, 7)


def test_strip_removes_unicode_white_space(spark):
    # made-up IDs padded with tab, no-break space and an information separator
    df = spark.createDataFrame([("\t 3000000032 ",), ("\x1f42 ",), (" ",)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["3000000032", "42", ""]


def test_ratio_pct_rounds_exact_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(23, 4000), (1, 8), (-1, 8), (2, 3), (-2, 3), (5, 0), (0, 7)], "n long, d long")
    got = [r[0] for r in df.select(ratio_pct("n", "d")).collect()]
    assert got == [0.58, 12.5, -12.5, 66.67, -66.67, None, 0.0]


def test_hashed_keys_match_known_values(spark):
    df = spark.createDataFrame([("Acme Bank", None)], "c string, s string")
    row = df.select(hashed_key("c").alias("k"), hashed_key(F.lit("UNKNOWN")).alias("u")).first()
    assert row["k"] == "ae0bd27e43185a35b7744bffcf9ef1cf"
    assert row["u"] == "ad921d60486366258809553a3db49a4a"
