"""Reference SQL (DuckDB dialect) for narrative selection, urgency and the streaming results.

RE2 has no look-behind, so a phrase boundary ("no letter, digit or
underscore just before or after") is matched as a group of its own.
"""

from riskloom.operators.text import URGENCY_RULES
from riskloom.plans.api_sql import HIT_ROWS_SQL
from riskloom.plans.warehouse_sql import WAREHOUSE_CTES, day, strip
from riskloom.schema import FEED_COLUMNS

_EDGE = r"[^\pL\pN_]"


def _urgency_reason(text: str) -> str:
    hits = [
        f"CASE WHEN regexp_matches(lower({text}), '(^|{_EDGE})(?:{'|'.join(phrases)})($|{_EDGE})') THEN '{name}' END"
        for name, phrases in URGENCY_RULES
    ]
    return f"NULLIF(concat_ws(' | ', {', '.join(hits)}), '')"


NARRATIVES_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT complaint_id, {strip("coalesce(complaint_what_happened, '')")} AS narrative, date_received, company, product, state
FROM cur WHERE {strip("coalesce(complaint_what_happened, '')")} <> ''"""

URGENCY_SQL = f"""SELECT complaint_id, CASE WHEN r IS NULL THEN 0 ELSE 1 END AS urgency_flag, r AS urgency_reason
FROM (SELECT complaint_id, {_urgency_reason('narrative')} AS r FROM ({NARRATIVES_SQL}))"""

ALERTS_SQL = f"""WITH flagged AS (
  SELECT {strip('complaint_id')} AS complaint_id, published_at, company,
    {_urgency_reason(strip("coalesce(complaint_what_happened, '')"))} AS r
  FROM complaint_feed)
SELECT complaint_id, make_timestamp(epoch_us(published_at)) AS first_flagged_at, r AS urgency_reason, company
FROM flagged WHERE complaint_id <> '' AND r IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY published_at, r NULLS FIRST, company NULLS FIRST) = 1"""

WEEKLY_VOLUME_SQL = f"""SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(count(DISTINCT id) AS BIGINT) AS complaints
FROM (SELECT {strip('complaint_id')} AS id, {day('date_received')} AS d FROM complaint_feed)
WHERE id <> '' AND d IS NOT NULL GROUP BY 1"""

UPSERT_SQL = f"""WITH {WAREHOUSE_CTES},
versions AS (SELECT complaint_id, count(DISTINCT published_at) AS v FROM nonblank GROUP BY complaint_id)
SELECT {', '.join('make_timestamp(epoch_us(c.published_at)) AS published_at' if col == 'published_at' else 'c.' + col for col in FEED_COLUMNS)},
  CAST(v.v AS BIGINT) AS version_count
FROM cur c JOIN versions v USING (complaint_id)"""

ORPHAN_HITS_SQL = f"""WITH {WAREHOUSE_CTES}, hits AS ({HIT_ROWS_SQL.replace('WITH usable AS', 'SELECT * FROM (WITH usable AS', 1)}))
SELECT h.complaint_id AS value, CAST(count(*) AS BIGINT) AS child_rows
FROM hits h ANTI JOIN cur c ON h.complaint_id = c.complaint_id
WHERE h.complaint_id IS NOT NULL GROUP BY h.complaint_id"""
