import csv
import datetime as dt
import io
import json
import os
import zipfile

import pytest

from riskloom.operators.quality import AuditFailed, require_key_audit
from riskloom.sources.publish import publish, read_published
from riskloom.sources.search_api import ingest_pages, latest_hits

ODD_VALUES = [
    ("1", 'said "stop", then\nleft', " leading space", "007"),
    ("2", "NA", "", "n/a"),
    ("3", "plain, with comma", "trailing space ", "NULL"),
    ("4", "crlf\r\nline", "é ü 東京", "None"),
]


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, data in members:
            z.writestr(name, data)


def _csv_text(rows, header):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    return buf.getvalue()


def _page(page_id, status, body, fetched=None):
    return (page_id, fetched or dt.datetime(2025, 7, 1, 0, 0, page_id), "size=2&frm=0", status, body)


def test_search_pages_parse_and_quarantine(spark):
    hit = lambda cid, **kw: {"_index": "i", "_id": cid, "_source": {"complaint_id": cid, "company": "Café Bank", "has_narrative": True, **kw}}
    good = json.dumps({"took": 1, "hits": {"total": {"value": 2}, "hits": [hit("10", tags=None), hit("11", state="CA", extra=1)]}})
    escaped = '{"hits": {"hits": [{"_source": {"complaint_id": "12", "company": "Caf\\u00e9"}}]}}'
    pages = [
        _page(1, 200, good),
        _page(2, 429, '{"error": "rate limited"}'),
        _page(3, 200, good[: len(good) // 2]),
        _page(4, 200, json.dumps({"hits": {"total": {"value": 0}, "hits": []}})),
        _page(5, 200, json.dumps({"error": "no hits"})),
        _page(6, 500, "<html>oops</html>"),
        _page(7, 200, escaped, dt.datetime(2025, 8, 1)),
    ]
    df = spark.createDataFrame(pages, "page_id long, fetched_at timestamp, request_query string, http_status int, body string")
    hits, quarantine = ingest_pages(df)
    assert {r.page_id for r in quarantine.collect()} == {2, 3, 5, 6}
    rows = {(r.page_id, r.hit_rank): r for r in hits.collect()}
    assert set(rows) == {(1, 0), (1, 1), (7, 0)}
    assert rows[(1, 0)].company == "Café Bank" and rows[(1, 0)].tags is None and rows[(1, 0)].has_narrative is True
    assert rows[(1, 1)].state == "CA" and rows[(7, 0)].company == "Café"
    again = spark.createDataFrame([_page(8, 200, json.dumps({"hits": {"hits": [hit("10", state="NY")]}}), dt.datetime(2025, 9, 1))], df.schema)
    both, _ = ingest_pages(df.unionByName(again))
    latest = {r.complaint_id: r.page_id for r in latest_hits(both).collect()}
    assert latest == {"10": 8, "11": 1, "12": 7}


def test_failed_audit_keeps_previous_table(spark, out_dir):
    good = spark.createDataFrame([("1",), ("2",)], "complaint_id string")
    publish(good, out_dir, "raw", audit=lambda w: require_key_audit(w, expected_rows=2))
    bad = spark.createDataFrame([("1",), ("1",)], "complaint_id string")
    with pytest.raises(AuditFailed):
        publish(bad, out_dir, "raw", audit=lambda w: require_key_audit(w, expected_rows=2))
    assert sorted(r.complaint_id for r in read_published(spark, out_dir, "raw").collect()) == ["1", "2"]
    assert len([d for d in os.listdir(f"{out_dir}/raw") if d.startswith("v")]) == 1
