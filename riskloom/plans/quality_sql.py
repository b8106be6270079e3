"""Reference SQL (DuckDB dialect) for the data-quality jobs over the raw feed."""

from riskloom.plans.warehouse_sql import WAREHOUSE_CTES, day, strip
from riskloom.schema import FEED_COLUMNS


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


RAW_QUALITY_REPORT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(DISTINCT complaint_id) AS BIGINT) AS unique_complaint_ids,
  CAST(count(*) - count(DISTINCT complaint_id) AS BIGINT) AS duplicate_complaint_ids,
  {', '.join(f"CAST(count(*) FILTER (WHERE {_blank(c)}) AS BIGINT) AS missing_{c}" for c in ['complaint_id', 'product', 'issue', 'company', 'date_received', 'timely'])},
  CAST(count(*) FILTER (WHERE NOT {_blank('timely')} AND timely NOT IN ('Yes', 'No')) AS BIGINT) AS unexpected_timely_values
FROM complaint_feed"""

KEY_AUDIT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE k IS NULL OR k = '') AS BIGINT) AS missing_keys,
  CAST(count(DISTINCT k) FILTER (WHERE k <> '') AS BIGINT) AS unique_keys,
  CAST(count(*) FILTER (WHERE k <> '') - count(DISTINCT k) FILTER (WHERE k <> '') AS BIGINT) AS duplicate_keys,
  count(*) FILTER (WHERE k IS NULL OR k = '') = 0 AND count(*) FILTER (WHERE k <> '') = count(DISTINCT k) FILTER (WHERE k <> '') AS passed
FROM (SELECT {strip('complaint_id')} AS k FROM complaint_feed)"""

ACCEPTED_TIMELY_SQL = """SELECT timely AS value, CAST(count(*) AS BIGINT) AS occurrences FROM complaint_feed
WHERE timely IS NOT NULL AND timely NOT IN ('Yes', 'No') GROUP BY timely"""

DUPLICATE_PRODUCT_KEYS_SQL = f"""WITH {WAREHOUSE_CTES}
SELECT product_key AS value, CAST(count(*) AS BIGINT) AS occurrences FROM dim_product GROUP BY product_key HAVING count(*) > 1"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM complaint_feed"
    for c in FEED_COLUMNS
)


def _frequencies(column: str, top: int | None = None) -> str:
    body = f"SELECT '{column}' AS column_name, {column} AS value, CAST(count(*) AS BIGINT) AS frequency FROM complaint_feed GROUP BY {column}"
    if top is None:
        return body
    return f"({body} ORDER BY frequency DESC, value ASC NULLS LAST LIMIT {top})"


VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    [_frequencies("timely"), _frequencies("submitted_via"), _frequencies("product", 10), _frequencies("company", 10)]
)

_TYPES = ", ".join(f"{c}:{'timestamp' if c == 'published_at' else 'string'}" for c in FEED_COLUMNS)
TABLE_PROFILE_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS row_count, CAST({len(FEED_COLUMNS)} AS INTEGER) AS column_count,
  '{_TYPES}' AS column_types, CAST(count(complaint_id) - count(DISTINCT complaint_id) AS BIGINT) AS duplicate_id_rows,
  min({day('date_received')}) AS earliest_received, max({day('date_received')}) AS latest_received
FROM complaint_feed"""

REQUIRED_NOT_NULL_SQL = f"""WITH {WAREHOUSE_CTES}
""" + "\nUNION ALL\n".join(
    f"SELECT complaint_id, '{c}' AS column_name FROM stg WHERE {c} IS NULL"
    for c in ["product", "issue", "company", "is_timely_response"]
)
