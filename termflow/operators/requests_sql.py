"""Reference SQL (DuckDB dialect) for request validation."""

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT', 'BOOLEAN')"


def _field_checks() -> str:
    parts = []
    for f in ("PPP", "PPA", "ESTADO_ACTUAL_ENCODED", "PROGRAMA_ENCODED"):
        parts.append(
            f"WHEN json_type(b, '$.{f}') NOT IN {_NUMERIC} THEN struct_pack(e := 'not_numeric', f := '{f}')\n"
            f"      WHEN json_type(b, '$.{f}') = 'DOUBLE' AND isnan(CAST(json_extract(b, '$.{f}') AS DOUBLE))"
            f" THEN struct_pack(e := 'nan', f := '{f}')"
        )
    for f in ("ESTADO_ACTUAL_ENCODED", "PROGRAMA_ENCODED"):
        parts.append(
            f"WHEN json_type(b, '$.{f}') = 'DOUBLE' AND NOT (isfinite(CAST(json_extract(b, '$.{f}') AS DOUBLE))"
            f" AND CAST(json_extract(b, '$.{f}') AS DOUBLE) = floor(CAST(json_extract(b, '$.{f}') AS DOUBLE)))"
            f" THEN struct_pack(e := 'not_whole', f := '{f}')"
        )
    return "\n      ".join(parts)


VALIDATED_CTE = f"""
bodies AS (
  SELECT request_id, received_at, coalesce(body, '{{}}') AS b FROM score_requests
),
typed AS (
  SELECT *, json_valid(b) AS is_json,
         CASE WHEN json_valid(b) THEN json_type(b) END AS top FROM bodies
),
missing AS (
  SELECT *, CASE WHEN top = 'OBJECT' THEN list_filter(['PPP', 'PPA', 'ESTADO_ACTUAL_ENCODED', 'PROGRAMA_ENCODED'],
                 lambda k: NOT list_contains(json_keys(b), k)) END AS absent
  FROM typed
),
judged AS (
  SELECT *, CASE
      WHEN NOT is_json THEN struct_pack(e := 'malformed', f := NULL::VARCHAR)
      WHEN top <> 'OBJECT' THEN struct_pack(e := 'not_object', f := NULL::VARCHAR)
      WHEN len(absent) > 0 THEN struct_pack(e := 'missing_fields', f := array_to_string(absent, ', '))
      {_field_checks()}
    END AS fail
  FROM missing
),
validated AS (
  SELECT request_id, received_at, CAST(CASE WHEN fail IS NULL THEN 200 ELSE 400 END AS INTEGER) AS status,
         fail.e AS error, fail.f AS field,
         CASE WHEN fail IS NULL THEN CAST(json_extract(b, '$.PPP') AS DOUBLE) END AS ppp,
         CASE WHEN fail IS NULL THEN CAST(json_extract(b, '$.PPA') AS DOUBLE) END AS ppa,
         CASE WHEN fail IS NULL THEN CAST(CAST(json_extract(b, '$.ESTADO_ACTUAL_ENCODED') AS DOUBLE) AS BIGINT) END
           AS state_code,
         CASE WHEN fail IS NULL THEN CAST(CAST(json_extract(b, '$.PROGRAMA_ENCODED') AS DOUBLE) AS BIGINT) END
           AS program_code
  FROM judged
)"""

VALIDATE_REQUESTS = "WITH " + VALIDATED_CTE + " SELECT * FROM validated"

REQUEST_STATUS_COUNTS = "WITH " + VALIDATED_CTE + """
SELECT status, error, count(*) AS n, count(DISTINCT request_id) AS n_ids FROM validated GROUP BY status, error"""
