"""Reference SQL (DuckDB dialect) for the search-API jobs over ``search_pages``."""

from riskloom.schema import SOURCE_COLUMNS

_FIELDS = ",\n  ".join(f"json_extract_string(h, '$._source.{c}') AS {c}" for c in SOURCE_COLUMNS)

#: One row per element of a usable page's hit list (status 200, valid JSON, hits.hits a list).
HIT_ROWS_SQL = f"""WITH usable AS (
  SELECT page_id, fetched_at, from_json(json_extract(body, '$.hits.hits'), '["JSON"]') AS hits
  FROM search_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.hits.hits') = 'ARRAY'),
flat AS (SELECT page_id, fetched_at, CAST(i - 1 AS INTEGER) AS hit_rank, hits[i] AS h
         FROM usable, generate_series(1, len(hits)) AS g(i) WHERE len(hits) > 0)
SELECT page_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, hit_rank,
  {_FIELDS},
  CASE json_extract(h, '$._source.has_narrative')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS has_narrative
FROM flat"""

#: Latest hit per complaint: greatest fetched_at, then greater page_id, then smaller hit_rank.
LATEST_HITS_SQL = f"""WITH hits AS ({HIT_ROWS_SQL})
SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY fetched_at DESC, page_id DESC, hit_rank) = 1"""

_HIT_COLUMNS = ["page_id", "fetched_at", "hit_rank"] + SOURCE_COLUMNS + ["has_narrative"]


def _values(field: str, top: int | None = None, item: str | None = None) -> str:
    item = item or field
    body = f"SELECT 'values:{field}' AS section, {item} AS item, CAST(count(*) AS BIGINT) AS n FROM kept GROUP BY 2"
    return body if top is None else f"({body} ORDER BY n DESC, item ASC NULLS LAST LIMIT {top})"


#: Profile of the newest 100 complaints seen in the hits.
API_PROFILE_SQL = (
    f"WITH latest AS ({LATEST_HITS_SQL}),\n"
    "kept AS (SELECT * FROM latest ORDER BY date_received DESC NULLS LAST, complaint_id DESC NULLS LAST LIMIT 100)\n"
    + "\nUNION ALL\n".join(
        [
            "SELECT 'rows' AS section, CAST(NULL AS VARCHAR) AS item, CAST(count(*) AS BIGINT) AS n FROM kept",
            "SELECT 'duplicate_ids', NULL, CAST(count(complaint_id) - count(DISTINCT complaint_id) AS BIGINT) FROM kept",
        ]
        + [f"SELECT 'nulls', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM kept" for c in _HIT_COLUMNS]
        + [
            _values("timely"),
            _values("submitted_via"),
            _values("has_narrative", item="lower(CAST(has_narrative AS VARCHAR))"),
            _values("product", 10),
            _values("company", 10),
        ]
    )
)
