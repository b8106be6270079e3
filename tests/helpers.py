from riskloom.schema import FEED_COLUMNS


def feed_frame(spark, rows):
    """A complaint_feed-shaped DataFrame from dicts (missing fields are NULL)."""
    import datetime as dt

    base = dt.datetime(2026, 3, 1, 12, 0, 0)
    full = []
    for i, r in enumerate(rows):
        rec = {c: None for c in FEED_COLUMNS}
        rec["source_file"] = "complaints_20260301_020000.csv"
        rec["published_at"] = base + dt.timedelta(minutes=i)
        rec.update(r)
        full.append(tuple(rec[c] for c in FEED_COLUMNS))
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS[:-1]) + ", published_at timestamp"
    return spark.createDataFrame(full, schema)
