"""Reference SQL (DuckDB dialect) for the warehouse jobs, over the input tables
registered as views under their own names.  Tests compare each job with its
statement.  Percentages use exact integer arithmetic (half away from zero),
white space and the date rule are spelled out, and DuckDB's regular
expressions are RE2, whose classes are given explicitly.
"""

from __future__ import annotations

# Unicode white space (the characters Python's str.strip removes), as an RE2 class.
WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def pct(num: str, den: str, scale: int = 100) -> str:
    """round(scale * num / den, 2), half away from zero, NULL when den is 0."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST((CASE WHEN ({num}) < 0 THEN -1 ELSE 1 END) * "
        f"(({2 * scale * 100} * abs({num}) + ({den})) // (2 * ({den}))) AS DOUBLE) / 100 END)"
    )


def day(x: str) -> str:
    """The calendar day a raw date names (the date rule), else NULL."""
    s = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') "
        f"AND try_strptime({s}, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({s}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END)"
    )


def utc_day(x: str) -> str:
    """The UTC date of the instant a raw date names."""
    s = strip(x)
    offset = f"try_strptime({s}, '%Y-%m-%dT%H:%M:%S%z')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CASE WHEN {day(x)} IS NOT NULL THEN DATE '1970-01-01' + CAST(floor(epoch({offset}) / 86400) AS INTEGER) END "
        f"ELSE {day(x)} END)"
    )


_LATER = [
    "date_received", "product", "sub_product", "issue", "sub_issue", "company", "state", "zip_code", "tags",
    "company_response", "company_public_response", "submitted_via",
    "date_sent_to_company", "timely", "source_file", "complaint_what_happened",
]
_TEXT = ["product", "sub_product", "issue", "sub_issue", "company", "state", "zip_code", "submitted_via", "company_response", "company_public_response"]


def _key(*parts: str) -> str:
    if len(parts) == 1:
        return f"md5(lower({parts[0]}))"
    return f"(CASE WHEN {parts[0]} IS NOT NULL THEN md5(lower({parts[0]} || '|' || coalesce({parts[1]}, ''))) END)"


#: Common table expressions: blank IDs dropped, current complaints, staging,
#: enrichment, dimensions and the fact.
WAREHOUSE_CTES = f"""
ids AS (SELECT * REPLACE ({strip('complaint_id')} AS complaint_id) FROM complaint_feed),
nonblank AS (SELECT * FROM ids WHERE complaint_id <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY published_at DESC,
    {', '.join(c + ' DESC NULLS LAST' for c in _LATER)}) AS _rn
  FROM nonblank),
cur AS (SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1),
stg AS (
  SELECT complaint_id,
    {', '.join(f"NULLIF(trim({c}, ' '), '') AS {c}" for c in _TEXT)},
    NULLIF(trim(complaint_what_happened, ' '), '') AS complaint_narrative,
    NULLIF(trim(tags, ' '), '') AS tags,
    {strip("coalesce(complaint_what_happened, '')")} <> '' AS has_narrative,
    CASE lower(trim(timely, ' ')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_timely_response,
    {utc_day('date_received')} AS received_date,
    {utc_day('date_sent_to_company')} AS sent_to_company_date,
    source_file, published_at
  FROM cur WHERE {day('date_received')} IS NOT NULL),
enr AS (
  SELECT *, CAST(date_trunc('month', received_date) AS DATE) AS received_month,
    CAST(year(received_date) AS INTEGER) AS received_year, CAST(month(received_date) AS INTEGER) AS received_month_number,
    CAST(quarter(received_date) AS INTEGER) AS received_quarter,
    CAST(datediff('day', received_date, sent_to_company_date) AS INTEGER) AS days_to_send_to_company,
    CASE WHEN has_narrative THEN 1 ELSE 0 END AS narrative_flag,
    CASE WHEN is_timely_response THEN 1 ELSE 0 END AS timely_response_flag,
    CASE WHEN NOT is_timely_response THEN 1 ELSE 0 END AS untimely_response_flag
  FROM stg),
fact AS (
  SELECT *, {_key('company')} AS company_key, {_key('product', 'sub_product')} AS product_key,
    {_key('issue', 'sub_issue')} AS issue_key, {_key("coalesce(state, 'UNKNOWN')")} AS geography_key,
    {_key("coalesce(submitted_via, 'UNKNOWN')")} AS submission_channel_key,
    CAST(strftime(received_date, '%Y%m%d') AS INTEGER) AS received_date_key
  FROM enr),
dim_company AS (
  SELECT md5(lower(company)) AS company_key, min(company) AS company_name FROM enr WHERE company IS NOT NULL GROUP BY lower(company)),
dim_product AS (
  SELECT DISTINCT {_key('product', 'sub_product')} AS product_key, product AS product_name, sub_product AS sub_product_name FROM enr WHERE product IS NOT NULL),
dim_issue AS (
  SELECT DISTINCT {_key('issue', 'sub_issue')} AS issue_key, issue AS issue_name, sub_issue AS sub_issue_name FROM enr WHERE issue IS NOT NULL),
dim_geography AS (
  SELECT DISTINCT md5(lower(coalesce(state, 'UNKNOWN'))) AS geography_key, coalesce(state, 'UNKNOWN') AS state_code FROM enr),
dim_channel AS (
  SELECT DISTINCT md5(lower(coalesce(submitted_via, 'UNKNOWN'))) AS submission_channel_key,
    coalesce(submitted_via, 'UNKNOWN') AS submission_channel FROM enr)
"""


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{body}"


def _measures(n: str = "n", t: str = "t", u: str = "u") -> str:
    return (
        f"CAST({n} AS BIGINT) AS complaint_count, {pct(n, f'sum({n}) OVER ()')} AS complaint_share_pct, "
        f"CAST({t} AS BIGINT) AS timely_responses, CAST({u} AS BIGINT) AS untimely_responses, "
        f"{pct(t, n)} AS timely_response_pct, {pct(u, n)} AS untimely_response_pct"
    )


def _scorecard(key: str, names: str, name_cols: str, spreads: list[tuple[str, str]], rank: str) -> str:
    counts = ", ".join(f"count(DISTINCT {src}) AS {out}" for out, src in spreads)
    return _with(
        f"""SELECT a.{key}, {name_cols}, {_measures()},
  {', '.join(f'CAST({out} AS BIGINT) AS {out}' for out, _ in spreads)},
  CAST(dense_rank() OVER (ORDER BY n DESC) AS BIGINT) AS {rank}
FROM (SELECT {key}, count(*) AS n, sum(timely_response_flag) AS t, sum(untimely_response_flag) AS u, {counts}
      FROM fact WHERE {key} IS NOT NULL GROUP BY {key}) a
JOIN {names} d ON a.{key} = d.{key}"""
    )


COMPANY_SCORECARD_SQL = _scorecard(
    "company_key", "dim_company", "d.company_name",
    [("distinct_products", "product_key"), ("distinct_issues", "issue_key"), ("distinct_states", "geography_key")],
    "company_rank",
)
PRODUCT_SCORECARD_SQL = _scorecard(
    "product_key", "dim_product", "d.product_name, d.sub_product_name",
    [("distinct_companies", "company_key"), ("distinct_issues", "issue_key"), ("distinct_states", "geography_key")],
    "product_rank",
)
ISSUE_SCORECARD_SQL = _scorecard(
    "issue_key", "dim_issue", "d.issue_name, d.sub_issue_name",
    [("distinct_companies", "company_key"), ("distinct_products", "product_key"), ("distinct_states", "geography_key")],
    "issue_rank",
)
STATE_SCORECARD_SQL = _scorecard(
    "geography_key", "dim_geography", "d.state_code",
    [("distinct_companies", "company_key"), ("distinct_products", "product_key"), ("distinct_issues", "issue_key")],
    "state_rank",
)

_TREND = """SELECT month_start_date, CAST(year(month_start_date) AS INTEGER) AS year,
  CAST(month(month_start_date) AS INTEGER) AS month_number, strftime(month_start_date, '%B') AS month_name,
  CAST(n AS BIGINT) AS complaint_count, CAST(lag(n) OVER (ORDER BY month_start_date) AS BIGINT) AS previous_month_complaints,
  CAST(n - lag(n) OVER (ORDER BY month_start_date) AS BIGINT) AS month_over_month_change,
  {growth} AS month_over_month_growth_pct,
  CAST(t AS BIGINT) AS timely_responses, CAST(u AS BIGINT) AS untimely_responses,
  {tp} AS timely_response_pct, {up} AS untimely_response_pct,
  CAST(dc AS BIGINT) AS distinct_companies, CAST(dp AS BIGINT) AS distinct_products,
  CAST(di AS BIGINT) AS distinct_issues, CAST(ds AS BIGINT) AS distinct_states
FROM (SELECT received_month AS month_start_date, count(*) AS n, sum(timely_response_flag) AS t,
        sum(untimely_response_flag) AS u, count(DISTINCT company_key) AS dc, count(DISTINCT product_key) AS dp,
        count(DISTINCT issue_key) AS di, count(DISTINCT geography_key) AS ds
      FROM fact GROUP BY received_month)""".format(
    growth=pct("(n - lag(n) OVER (ORDER BY month_start_date))", "lag(n) OVER (ORDER BY month_start_date)"),
    tp=pct("t", "n"),
    up=pct("u", "n"),
)
MONTHLY_TREND_SQL = _with(_TREND)

_SCORES = """, sc AS ({scorecard}),
b AS (SELECT min(complaint_count) AS lo_n, max(complaint_count) AS hi_n, min(distinct_products) AS lo_p, max(distinct_products) AS hi_p,
        min(distinct_issues) AS lo_i, max(distinct_issues) AS hi_i, min(distinct_states) AS lo_s, max(distinct_states) AS hi_s,
        min(untimely_response_pct) AS lo_u, max(untimely_response_pct) AS hi_u FROM sc),
comp AS (
  SELECT sc.*,
    {c_n} AS c_n, {c_p} AS c_p, {c_i} AS c_i, {c_s} AS c_s, {c_u} AS c_u
  FROM sc CROSS JOIN b),
scored AS (SELECT *, round(0.45 * c_n + 0.15 * c_p + 0.20 * c_i + 0.10 * c_s + 0.10 * c_u, 2) AS rs FROM comp)
@@SPLIT@@SELECT company_key, company_name, complaint_count, complaint_share_pct, timely_responses, untimely_responses,
  timely_response_pct, untimely_response_pct, distinct_products, distinct_issues, distinct_states, company_rank,
  CAST(round(c_n, 2) AS DOUBLE) AS complaint_volume_score, CAST(round(c_p, 2) AS DOUBLE) AS product_exposure_score,
  CAST(round(c_i, 2) AS DOUBLE) AS issue_exposure_score, CAST(round(c_s, 2) AS DOUBLE) AS geography_exposure_score,
  CAST(round(c_u, 2) AS DOUBLE) AS response_risk_score, CAST(rs AS DOUBLE) AS risk_score,
  CASE WHEN rs >= 70 THEN 'High' WHEN rs >= 40 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM scored"""


def _component(x: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} = {lo} THEN CAST(0 AS DECIMAL(28,10)) ELSE CAST(100.0 * ({x} - {lo}) / ({hi} - {lo}) AS DECIMAL(28,10)) END"


_SCORE_PARTS = "WITH " + WAREHOUSE_CTES + _SCORES.format(
    scorecard=COMPANY_SCORECARD_SQL[len("WITH " + WAREHOUSE_CTES) + 1 :],
    c_n=_component("complaint_count", "lo_n", "hi_n"),
    c_p=_component("distinct_products", "lo_p", "hi_p"),
    c_i=_component("distinct_issues", "lo_i", "hi_i"),
    c_s=_component("distinct_states", "lo_s", "hi_s"),
    c_u=_component("untimely_response_pct", "lo_u", "hi_u"),
)
_SCORE_CTES, _SCORE_SELECT = _SCORE_PARTS.split("@@SPLIT@@")
RISK_SCORE_SQL = _SCORE_CTES + _SCORE_SELECT

DIM_COMPANY_SQL = _with("SELECT * FROM dim_company")
DIM_PRODUCT_SQL = _with("SELECT * FROM dim_product")
DIM_ISSUE_SQL = _with("SELECT * FROM dim_issue")
DIM_GEOGRAPHY_SQL = _with("SELECT * FROM dim_geography")
DIM_CHANNEL_SQL = _with("SELECT * FROM dim_channel")
DIM_DATE_SQL = _with(
    """SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%B') AS month_name,
  strftime(d, '%b') AS month_short_name, CAST(date_trunc('month', d) AS DATE) AS month_start_date,
  CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(day(d) AS INTEGER) AS day_of_month, strftime(d, '%A') AS day_name,
  CAST(isodow(d) AS INTEGER) AS day_of_week_number, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY)) AS DATE) AS d FROM enr)"""
)
NAIVE_PUBLISHED = "make_timestamp(epoch_us(published_at)) AS published_at"
CURRENT_COMPLAINTS_SQL = _with(f"SELECT * REPLACE ({NAIVE_PUBLISHED}) FROM cur")
NONBLANK_IDS_SQL = _with(f"SELECT * REPLACE ({NAIVE_PUBLISHED}) FROM nonblank")
PRODUCT_MONTHLY_TREND_SQL = _with(
    """SELECT product, received_month, CAST(n AS BIGINT) AS complaint_count,
  CAST(lag(n) OVER w AS BIGINT) AS previous_month_complaints, CAST(n - lag(n) OVER w AS BIGINT) AS month_over_month_change,
  {growth} AS month_over_month_growth_pct, {rate} AS untimely_rate_pct
FROM (SELECT product, received_month, count(*) AS n, sum(untimely_response_flag) AS u FROM enr
      WHERE product IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY product ORDER BY received_month)""".format(
        growth=pct("(n - lag(n) OVER w)", "lag(n) OVER w"), rate=pct("u", "n")
    )
)
ISSUE_MONTHLY_TREND_SQL = _with(
    """SELECT issue, received_month, CAST(n AS BIGINT) AS complaint_count,
  CAST(lag(n) OVER w AS BIGINT) AS previous_month_complaints, CAST(n - lag(n) OVER w AS BIGINT) AS month_over_month_change,
  {growth} AS month_over_month_growth_pct
FROM (SELECT issue, received_month, count(*) AS n FROM enr WHERE issue IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY issue ORDER BY received_month)""".format(growth=pct("(n - lag(n) OVER w)", "lag(n) OVER w"))
)
HIGHEST_RISK_COMBINATIONS_SQL = "WITH " + WAREHOUSE_CTES + f""",
named AS (SELECT company_name AS company, product, issue, coalesce(state, 'UNKNOWN') AS state, untimely_response_flag AS late
          FROM enr JOIN dim_company ON md5(lower(enr.company)) = dim_company.company_key WHERE product IS NOT NULL AND issue IS NOT NULL),
whole AS (SELECT count(*)::HUGEINT AS n, sum(late)::HUGEINT AS u FROM named),
sets AS (SELECT concat_ws('+', CASE WHEN grouping(company) = 0 THEN 'company' END, CASE WHEN grouping(product) = 0 THEN 'product' END,
           CASE WHEN grouping(issue) = 0 THEN 'issue' END, CASE WHEN grouping(state) = 0 THEN 'state' END) AS dimensions,
         company, product, issue, state, count(*)::HUGEINT AS c, sum(late)::HUGEINT AS l
         FROM named GROUP BY CUBE (company, product, issue, state)),
above AS (SELECT sets.*, n, l * n - c * u AS excess FROM sets, whole WHERE contains(dimensions, '+') AND l * n - c * u > 0)
SELECT dimensions, CAST(row_number() OVER w AS INTEGER) AS position, company, product, issue, state, CAST(c AS BIGINT) AS complaint_count,
  CAST(l AS BIGINT) AS untimely_responses, {pct('l', 'c')} AS untimely_response_pct, {pct('excess', 'n', scale=1)} AS excess_untimely
FROM above
WINDOW w AS (PARTITION BY dimensions ORDER BY excess DESC, company NULLS FIRST, product NULLS FIRST, issue NULLS FIRST, state NULLS FIRST)
QUALIFY row_number() OVER w <= 20"""
YEAR_OVER_YEAR_SQL = "WITH " + WAREHOUSE_CTES + """, m AS (SELECT received_month AS month_start_date, count(*) AS n FROM fact GROUP BY 1)
SELECT a.month_start_date, CAST(a.n AS BIGINT) AS complaint_count, CAST(b.n AS BIGINT) AS year_ago_complaints,
  CAST(a.n - b.n AS BIGINT) AS yoy_change, {growth} AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.month_start_date = CAST(a.month_start_date - INTERVAL 12 MONTH AS DATE)""".format(
    growth=pct("(a.n - b.n)", "b.n")
)
COMPANY_PRODUCT_SQL = _with(
    """SELECT p.company_key, p.product_key, d.company_name, CAST(n AS BIGINT) AS complaint_count,
  {share} AS complaint_share_pct, CAST(t AS BIGINT) AS timely_responses, CAST(u AS BIGINT) AS untimely_responses,
  {tp} AS timely_response_pct, {up} AS untimely_response_pct, {sc} AS share_of_company_pct,
  CAST(dense_rank() OVER (ORDER BY n DESC) AS BIGINT) AS pair_rank
FROM (SELECT company_key, product_key, count(*) AS n, sum(timely_response_flag) AS t, sum(untimely_response_flag) AS u
      FROM fact WHERE company_key IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL) p
JOIN dim_company d ON p.company_key = d.company_key""".format(
        share=pct("n", "sum(n) OVER ()"), tp=pct("t", "n"), up=pct("u", "n"), sc=pct("n", "sum(n) OVER (PARTITION BY p.company_key)")
    )
)
PRODUCT_ISSUE_DRIVERS_SQL = _with(
    """SELECT product, issue, CAST(r AS INTEGER) AS issue_rank, CAST(n AS BIGINT) AS complaint_count,
  {share} AS share_of_product_pct, {rate} AS untimely_rate_pct
FROM (SELECT product, issue, n, u, row_number() OVER (PARTITION BY product ORDER BY n DESC, issue) AS r,
        sum(n) OVER (PARTITION BY product) AS pn
      FROM (SELECT product, issue, count(*) AS n, sum(untimely_response_flag) AS u FROM enr
            WHERE product IS NOT NULL AND issue IS NOT NULL GROUP BY ALL))
WHERE r <= 3""".format(share=pct("n", "pn"), rate=pct("u", "n"))
)
FILTER_COMPLETE_MONTHS_SQL = f"""SELECT * REPLACE (make_timestamp(epoch_us(published_at)) AS published_at), {day('date_received')} AS received_date FROM complaint_feed
WHERE {day('date_received')} >= DATE '2025-01-01' AND {day('date_received')} < DATE '2026-01-01'"""
LATEST_SNAPSHOT_ROWS_SQL = r"""SELECT f.* REPLACE (make_timestamp(epoch_us(f.published_at)) AS published_at) FROM complaint_feed f
JOIN (SELECT file_name FROM snapshot_files WHERE regexp_full_match(file_name, 'complaints_[0-9]{8}_[0-9]{6}\.csv')
      ORDER BY modified_at DESC, file_name DESC LIMIT 1) s ON f.source_file = s.file_name"""


def _instant(x: str) -> str:
    """The instant a raw date names, as a naive UTC timestamp."""
    s_ = strip(x)
    offset = f"try_strptime({s_}, '%Y-%m-%dT%H:%M:%S%z')"
    return (
        f"(CASE WHEN {day(x)} IS NULL THEN NULL "
        f"WHEN regexp_full_match({s_}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+-][0-9]{{2}}:[0-9]{{2}}') "
        f"THEN make_timestamp(epoch_us({offset})) ELSE CAST({day(x)} AS TIMESTAMP) END)"
    )


STAGED_COMPLAINTS_SQL = _with(
    f"""SELECT s.complaint_id, s.product, s.sub_product, s.issue, s.sub_issue, s.company, s.state, s.zip_code,
  s.submitted_via, s.company_response, s.company_public_response, s.complaint_narrative, s.tags, s.has_narrative,
  s.is_timely_response, {_instant('c.date_received')} AS received_at, {_instant('c.date_sent_to_company')} AS sent_to_company_at,
  s.source_file, make_timestamp(epoch_us(s.published_at)) AS published_at
FROM stg s JOIN cur c ON s.complaint_id = c.complaint_id"""
)

SAMPLE_SQL = _with(
    """SELECT complaint_id, md5('42:' || complaint_id) AS sample_key FROM cur
QUALIFY row_number() OVER (ORDER BY md5('42:' || complaint_id), complaint_id)
  <= 100"""
)

TREND_LAG_CONTINUITY_SQL = _with(
    f""", tr AS ({_TREND})
SELECT month_start_date, month_position, previous_month_complaints FROM (
  SELECT month_start_date, CAST(row_number() OVER (ORDER BY month_start_date) AS BIGINT) AS month_position, previous_month_complaints FROM tr)
WHERE (month_position = 1 AND previous_month_complaints IS NOT NULL) OR (month_position > 1 AND previous_month_complaints IS NULL)"""
).replace("WITH \n", "WITH ").replace(WAREHOUSE_CTES + "\n, tr", WAREHOUSE_CTES + ", tr")

EXECUTIVE_OVERVIEW_SQL = "WITH " + WAREHOUSE_CTES + f""", tr AS ({_TREND}),
t AS (SELECT count(*) AS n, count(DISTINCT company_key) AS c, sum(timely_response_flag) AS ti,
        sum(untimely_response_flag) AS un, sum(narrative_flag) AS na FROM fact),
d AS (SELECT datediff('day', min(received_date), max(received_date)) + 1 AS days FROM enr),
latest AS (SELECT * FROM tr ORDER BY month_start_date DESC LIMIT 1),
tp AS (SELECT product FROM enr WHERE product IS NOT NULL GROUP BY product ORDER BY count(*) DESC, product LIMIT 1),
tis AS (SELECT issue FROM enr WHERE issue IS NOT NULL GROUP BY issue ORDER BY count(*) DESC, issue LIMIT 1)
SELECT CAST(n AS BIGINT) AS total_complaints, CAST(c AS BIGINT) AS companies, {pct('ti', 'n')} AS timely_rate_pct,
  {pct('un', 'n')} AS untimely_rate_pct, {pct('na', 'n')} AS narrative_rate_pct, {pct('n', 'days', scale=1)} AS avg_per_day,
  latest.month_start_date AS latest_month, latest.complaint_count AS latest_month_complaints,
  latest.previous_month_complaints, latest.month_over_month_growth_pct, tp.product AS top_product, tis.issue AS top_issue
FROM t, d, latest, tp, tis"""

CONCENTRATION_SQL = _SCORE_CTES + f""", scores AS ({_SCORE_SELECT}),
top_ranked AS (SELECT *, row_number() OVER w AS pos, sum(complaint_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(complaint_count) OVER () AS tot
           FROM scores WINDOW w AS (ORDER BY complaint_count DESC, company_name, company_key))
SELECT CAST(pos AS INTEGER) AS position, company_key, company_name, complaint_count, complaint_share_pct, timely_response_pct,
  risk_score, risk_tier, {pct('run', 'tot')} AS cumulative_share_pct
FROM top_ranked WHERE pos <= 10"""


_INSTANTS = f"""{_instant('c.date_received')} AS received_at, {_instant('c.date_sent_to_company')} AS sent_to_company_at"""

ENRICHED_SQL = _with(
    f"""SELECT e.* REPLACE (make_timestamp(epoch_us(e.published_at)) AS published_at), {_INSTANTS}
FROM enr e JOIN cur c ON e.complaint_id = c.complaint_id"""
)

FACT_SQL = _with(
    f"""SELECT f.* REPLACE (make_timestamp(epoch_us(f.published_at)) AS published_at), {_INSTANTS}
FROM fact f JOIN cur c ON f.complaint_id = c.complaint_id"""
)

_WINDOW = f"""pop AS (SELECT complaint_id, {day('date_received')} AS d FROM cur
             WHERE {day('date_received')} >= DATE '2025-01-01' AND {day('date_received')} < DATE '2026-01-01'),
size AS (SELECT 100 AS n),
smp AS (SELECT * FROM pop QUALIFY row_number() OVER (ORDER BY md5('42:' || complaint_id), complaint_id) <= (SELECT n FROM size))"""

PERIOD_DISTRIBUTION_SQL = "WITH " + WAREHOUSE_CTES + ", " + _WINDOW + f""",
months AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
pc AS (SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(*) AS n FROM pop GROUP BY 1),
sc AS (SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(*) AS n FROM smp GROUP BY 1),
j AS (SELECT months.m, coalesce(pc.n, 0) AS pn, coalesce(sc.n, 0) AS sn FROM months LEFT JOIN pc ON pc.m = months.m LEFT JOIN sc ON sc.m = months.m)
SELECT m AS month_start, CAST(pn AS BIGINT) AS population_count, coalesce({pct('pn', 'sum(pn) OVER ()')}, 0.0) AS population_pct,
  CAST(sn AS BIGINT) AS sample_count, coalesce({pct('sn', 'sum(sn) OVER ()')}, 0.0) AS sample_pct
FROM j"""

EXTRACT_AUDIT_SQL = "WITH " + WAREHOUSE_CTES + ", " + _WINDOW + """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT complaint_id) AS BIGINT) AS unique_ids,
  CAST(count(*) - count(DISTINCT complaint_id) AS BIGINT) AS duplicate_ids, min(d) AS earliest_received, max(d) AS latest_received,
  CAST(count(DISTINCT date_trunc('month', d)) AS BIGINT) AS months_covered,
  count(*) = (SELECT n FROM size) AND count(DISTINCT complaint_id) = (SELECT n FROM size) AND count(DISTINCT date_trunc('month', d)) = 12 AS passed
FROM smp"""

RECONCILE_MARTS_SQL = _with(
    """, covered AS (
  SELECT 'company' AS mart, count(*) FILTER (WHERE company_key IS NOT NULL) AS fact_rows,
         (SELECT count(*) FROM fact f JOIN dim_company d USING (company_key)) AS mart_total FROM fact
  UNION ALL SELECT 'product', count(*) FILTER (WHERE product_key IS NOT NULL),
         (SELECT count(*) FROM fact f JOIN dim_product d USING (product_key)) FROM fact
  UNION ALL SELECT 'issue', count(*) FILTER (WHERE issue_key IS NOT NULL),
         (SELECT count(*) FROM fact f JOIN dim_issue d USING (issue_key)) FROM fact
  UNION ALL SELECT 'geography', count(*), (SELECT count(*) FROM fact f JOIN dim_geography d USING (geography_key)) FROM fact
  UNION ALL SELECT 'monthly', count(*), count(*) FROM fact)
SELECT mart, CAST(fact_rows AS BIGINT) AS fact_rows, CAST(mart_total AS BIGINT) AS mart_total FROM covered WHERE fact_rows <> mart_total"""
).replace(WAREHOUSE_CTES + "\n, covered", WAREHOUSE_CTES + ", covered")

RECONCILE_SCORE_ROWS_SQL = _SCORE_CTES + f""", scores AS ({_SCORE_SELECT})
SELECT CAST(a AS BIGINT) AS scorecard_rows, CAST(b AS BIGINT) AS score_rows
FROM (SELECT count(*) AS a FROM sc), (SELECT count(*) AS b FROM scores) WHERE a <> b"""
