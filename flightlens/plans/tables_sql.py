"""Reference SQL (DuckDB dialect) for the table, feature, graph and encoding jobs.

Each constant states, in plain SQL over the tables ``flights``, ``airports``
and ``carriers``, what the matching job in :mod:`flightlens.plans.features`,
:mod:`flightlens.plans.network` or :mod:`flightlens.plans.models` returns.
The tests run both and compare.
"""

from flightlens.sources.tables import CAUSE_COLUMNS, DOUBLE_COLUMNS, FLIGHT_NAMES

# Every flights column with NaN read as NULL, in table order.
_CLEAN_COLUMNS = ",\n    ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in DOUBLE_COLUMNS else c
    for c in FLIGHT_NAMES)

# All flights rows as stored, NaN read as NULL.
CLEAN_ROWS_CTE = f"""
clean AS (
  SELECT
    {_CLEAN_COLUMNS}
  FROM flights
)"""

# Latest version of every leg, NaN read as NULL.
CURRENT_CTE = "WITH" + CLEAN_ROWS_CTE + """,
cur AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY LEG_ID ORDER BY LOADED_AT DESC) = 1
)"""

_FLIGHT_LIST = ", ".join(FLIGHT_NAMES)


def _minutes(c: str) -> str:
    return f"CAST(floor({c} / 100) * 60 + ({c} - floor({c} / 100) * 100) AS INTEGER)"


FLIGHTS_INGEST_SQL = CURRENT_CTE + f"""
SELECT {_FLIGHT_LIST}, CAST(month(FL_DATE) AS INTEGER) AS FL_DATE_MONTH FROM cur
"""

ACTIVE_FLIGHTS_SQL = CURRENT_CTE + f"""
SELECT {", ".join("cur." + c for c in FLIGHT_NAMES)},
       CAST(month(FL_DATE) AS INTEGER) AS FL_DATE_MONTH,
       CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS day_of_week,
       coalesce(c.NAME, cur.OP_CARRIER) AS carrier_name
FROM cur LEFT JOIN carriers c ON c.CODE = cur.OP_CARRIER
WHERE cur.CANCELLED IS DISTINCT FROM 1
"""

ENRICHED_FLIGHTS_SQL = CURRENT_CTE + f""",
served AS (
  SELECT * FROM airports WHERE IATA_CODE IS NOT NULL AND TYPE IS DISTINCT FROM 'closed'
)
SELECT {", ".join("cur." + c for c in FLIGHT_NAMES)},
       s.NAME AS ORIGIN_NAME, s.MUNICIPALITY AS ORIGIN_MUNICIPALITY,
       s.LATITUDE AS ORIGIN_LATITUDE, s.LONGITUDE AS ORIGIN_LONGITUDE,
       s.ISO_REGION AS ORIGIN_ISO_REGION,
       cur.ORIGIN || '-' || cur.DEST AS ROUTE,
       cur.OP_CARRIER || CAST(cur.OP_CARRIER_FL_NUM AS VARCHAR) AS FULL_FL_NUM,
       CAST(month(cur.FL_DATE) AS INTEGER) AS FL_DATE_MONTH,
       {_minutes("cur.CRS_DEP_TIME")} AS CRS_DEP_TIME_MINUTES,
       nullif(regexp_extract(s.ISO_REGION, 'US-([A-Z0-9]{{2}})', 1), '') AS state
FROM cur LEFT JOIN served s ON s.IATA_CODE = cur.ORIGIN
"""

_CLOCK = ["DEP_TIME", "ARR_TIME", "CRS_DEP_TIME", "CRS_ARR_TIME", "ACTUAL_ELAPSED_TIME",
          "CRS_ELAPSED_TIME"]
_GROUND = {"TAXI_OUT", "TAXI_IN", "WHEELS_OFF", "WHEELS_ON"}
_TOTAL = " + ".join(f"coalesce({c}, 0)" for c in CAUSE_COLUMNS)

FEATURE_TABLE_SQL = CURRENT_CTE + f""",
kept AS (SELECT * FROM cur WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL),
w AS (SELECT ORIGIN, DEST, count(*) AS WEIGHT FROM kept GROUP BY 1, 2),
od AS (SELECT ORIGIN, count(DISTINCT DEST) AS ORIGIN_DEGREES FROM kept GROUP BY 1),
dd AS (SELECT DEST, count(DISTINCT ORIGIN) AS DEST_DEGREES FROM kept GROUP BY 1)
SELECT {", ".join("k." + c for c in FLIGHT_NAMES if c not in _GROUND)},
       {", ".join(f"{_minutes('k.' + c)} AS {c}_MINUTES" for c in _CLOCK)},
       CAST(month(k.FL_DATE) AS INTEGER) AS FL_DATE_MONTH,
       CAST(isodow(k.FL_DATE) - 1 AS INTEGER) AS FL_DATE_DAY,
       0 AS FL_TIME,
       CAST(weekofyear(k.FL_DATE) AS INTEGER) AS FL_DATE_WEEK,
       isodow(k.FL_DATE) - 1 IN (5, 6) AS IS_WEEKEND,
       w.WEIGHT, od.ORIGIN_DEGREES, dd.DEST_DEGREES,
       {" + ".join(f"coalesce(k.{c}, 0)" for c in CAUSE_COLUMNS)} AS TOTAL_DELAY_FRM_CATEGORIES,
       k.ARR_DELAY + k.DEP_DELAY AS NETT_DELAY,
       coalesce(k.ARR_DELAY > 10, false) AS ARR_DELAY_TAG,
       coalesce(k.DEP_DELAY > 10, false) AS DEP_DELAY_TAG,
       coalesce(k.ARR_DELAY > 10, false) OR coalesce(k.DEP_DELAY > 10, false) AS DELAY_TAG
FROM kept k JOIN w ON w.ORIGIN = k.ORIGIN AND w.DEST = k.DEST
JOIN od ON od.ORIGIN = k.ORIGIN JOIN dd ON dd.DEST = k.DEST
"""

DELAY_LABELS_SQL = CURRENT_CTE + f"""
SELECT LEG_ID,
       coalesce(ARR_DELAY > 10, false) AS ARR_DELAY_LABEL,
       coalesce(DEP_DELAY > 10, false) AS DEP_DELAY_LABEL,
       coalesce(ARR_DELAY > 10, false) OR coalesce(DEP_DELAY > 10, false) AS DELAY_LABEL,
       {", ".join(f"CAST(coalesce({c}, 0) >= 10 AS INTEGER) AS {c}_LABEL" for c in
                  ["CARRIER_DELAY", "WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY",
                   "LATE_AIRCRAFT_DELAY"])},
       {_TOTAL} AS TOTAL_DELAY_FRM_CATEGORIES,
       ARR_DELAY + DEP_DELAY AS NETT_DELAY
FROM cur
"""

DURATION_TRAINING_ROWS_SQL = CURRENT_CTE + f"""
SELECT LEG_ID, CAST(month(FL_DATE) AS INTEGER) AS FL_DATE_MONTH,
       CAST(isodow(FL_DATE) - 1 AS INTEGER) AS FL_DATE_DAY,
       CAST(isodow(FL_DATE) - 1 IN (5, 6) AS INTEGER) AS IS_WEEKEND,
       0 AS FL_TIME, {_minutes("CRS_DEP_TIME")} AS CRS_DEP_TIME_MINUTES,
       ORIGIN, DEST, OP_CARRIER, DEP_DELAY
FROM cur WHERE DEP_DELAY IS NOT NULL
"""

LATE_TRAINING_ROWS_SQL = CURRENT_CTE + """
SELECT LEG_ID, OP_CARRIER, ORIGIN, DEST, CRS_DEP_TIME,
       CAST(month(FL_DATE) AS INTEGER) AS FL_DATE_MONTH,
       CAST(isodow(FL_DATE) - 1 AS INTEGER) AS FL_DATE_DAY,
       coalesce(DEP_DELAY > 10, false) AS DEP_DELAY_LABEL
FROM cur
WHERE NOT (CANCELLED IS NOT DISTINCT FROM 1 AND DIVERTED IS NOT DISTINCT FROM 1)
  AND AIR_TIME IS NOT NULL
"""

ROUTE_EDGES_CTE = CURRENT_CTE + """,
edges AS (
  SELECT ORIGIN, DEST, count(*) AS WEIGHT FROM cur
  WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL GROUP BY 1, 2
),
vertices AS (SELECT ORIGIN AS airport FROM edges UNION SELECT DEST FROM edges)
"""

ROUTE_GRAPH_BUILD_SQL = ROUTE_EDGES_CTE + "SELECT ORIGIN, DEST, WEIGHT FROM edges"

AIRPORT_STRENGTH_SQL = ROUTE_EDGES_CTE + """
SELECT v.airport,
       (SELECT count(*) FROM edges e WHERE e.ORIGIN = v.airport) AS out_strength,
       (SELECT count(*) FROM edges e WHERE e.DEST = v.airport) AS in_strength,
       CAST(coalesce((SELECT sum(WEIGHT) FROM edges e WHERE e.ORIGIN = v.airport), 0) AS BIGINT)
         AS out_weight,
       CAST(coalesce((SELECT sum(WEIGHT) FROM edges e WHERE e.DEST = v.airport), 0) AS BIGINT)
         AS in_weight
FROM vertices v
"""

AIRPORT_DEGREES_SQL = ROUTE_EDGES_CTE + """
SELECT v.airport,
       (SELECT count(DISTINCT DEST) FROM edges e WHERE e.ORIGIN = v.airport) AS out_degree,
       (SELECT count(DISTINCT ORIGIN) FROM edges e WHERE e.DEST = v.airport) AS in_degree
FROM vertices v
"""

GRAPH_SIZE_SQL = ROUTE_EDGES_CTE + """
SELECT (SELECT count(*) FROM vertices) AS airports, (SELECT count(*) FROM edges) AS routes
"""

AIRPORT_CODES_SQL = """
WITH codes AS (
  SELECT ORIGIN AS code FROM flights WHERE ORIGIN IS NOT NULL
  UNION SELECT DEST FROM flights WHERE DEST IS NOT NULL
)
SELECT code, CAST(row_number() OVER (ORDER BY code COLLATE "C") - 1 AS INTEGER) AS idx FROM codes
"""

TARGET_ENCODING_SQL = CURRENT_CTE + """,
rows AS (SELECT * FROM cur WHERE DEP_DELAY IS NOT NULL),
g AS (SELECT avg(DEP_DELAY) AS global_mean FROM rows),
stacked AS (
  SELECT 'ORIGIN' AS feature, ORIGIN AS value, DEP_DELAY FROM rows
  UNION ALL SELECT 'DEST', DEST, DEP_DELAY FROM rows
  UNION ALL SELECT 'OP_CARRIER', OP_CARRIER, DEP_DELAY FROM rows
),
per AS (
  SELECT feature, value, count(*) AS n, avg(DEP_DELAY) AS category_mean
  FROM stacked WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT feature, value, n, category_mean, global_mean,
       (1 / (1 + exp(-(n - 20) / 10.0))) * category_mean
         + (1 - 1 / (1 + exp(-(n - 20) / 10.0))) * global_mean AS encoded
FROM per, g
"""

ORDINAL_ENCODING_SQL = CURRENT_CTE + """,
rows AS (
  SELECT * FROM cur
  WHERE NOT (CANCELLED IS NOT DISTINCT FROM 1 AND DIVERTED IS NOT DISTINCT FROM 1)
    AND AIR_TIME IS NOT NULL
),
airport_vocab AS (
  SELECT code, row_number() OVER (ORDER BY code COLLATE "C") - 1 AS idx FROM (
    SELECT ORIGIN AS code FROM rows WHERE ORIGIN IS NOT NULL
    UNION SELECT DEST FROM rows WHERE DEST IS NOT NULL)
),
carrier_vocab AS (
  SELECT code, row_number() OVER (ORDER BY code COLLATE "C") - 1 AS idx FROM (
    SELECT DISTINCT OP_CARRIER AS code FROM rows WHERE OP_CARRIER IS NOT NULL)
)
SELECT r.LEG_ID, CAST(o.idx AS INTEGER) AS ORIGIN_CODE, CAST(d.idx AS INTEGER) AS DEST_CODE,
       CAST(c.idx AS INTEGER) AS OP_CARRIER_CODE
FROM rows r
LEFT JOIN airport_vocab o ON o.code = r.ORIGIN
LEFT JOIN airport_vocab d ON d.code = r.DEST
LEFT JOIN carrier_vocab c ON c.code = r.OP_CARRIER
"""

_PROFILE_PARTS = [f"""
  SELECT {i} AS pos, '{name}' AS column_name, count({name}) AS non_null,
         count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS uniq,
         count(*) AS n_rows
  FROM clean""" for i, name in enumerate(FLIGHT_NAMES)]

_PROFILE_TYPES = "\n".join(
    f"    WHEN '{n}' THEN '{t}'" for n, t in [
        ("LEG_ID", "bigint"), ("FL_DATE", "date"), ("OP_CARRIER", "string"),
        ("OP_CARRIER_FL_NUM", "int"), ("ORIGIN", "string"), ("DEST", "string"),
        ("CANCELLATION_CODE", "string"), ("LOADED_AT", "timestamp")])

FLIGHTS_COLUMN_PROFILE_SQL = "WITH" + CLEAN_ROWS_CTE + """,
stats AS (""" + "\n  UNION ALL".join(_PROFILE_PARTS) + f"""
)
SELECT column_name AS "column",
       CASE column_name
{_PROFILE_TYPES}
         ELSE 'double' END AS dtype,
       non_null, null_count,
       round_even(10000.0 * null_count / n_rows, 0) / 100 + 0.0 AS null_pct,
       uniq AS "unique",
       CAST(sum(uniq) OVER () AS BIGINT) AS unique_total
FROM stats
"""

FLIGHTS_COMPACT_COPY_SQL = "WITH" + CLEAN_ROWS_CTE + f"""
SELECT {", ".join(f"CAST({c} AS FLOAT) AS {c}" if c in DOUBLE_COLUMNS else c
                  for c in FLIGHT_NAMES)}
FROM clean
"""

_CHANGES = ",\n    ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER leg THEN '{c}' END"
    for c in FLIGHT_NAMES if c not in ("LEG_ID", "LOADED_AT"))

FLIGHTS_VERSION_HISTORY_SQL = "WITH" + CLEAN_ROWS_CTE + f"""
SELECT {_FLIGHT_LIST}, CAST(row_number() OVER leg AS INTEGER) AS version,
  lead(LOADED_AT) OVER leg AS valid_to, lead(LOADED_AT) OVER leg IS NULL AS is_current,
  CASE WHEN row_number() OVER leg = 1 THEN [] ELSE list_filter([
    {_CHANGES}], lambda x: x IS NOT NULL) END AS changed_columns
FROM (SELECT DISTINCT * FROM clean)
WINDOW leg AS (PARTITION BY LEG_ID ORDER BY LOADED_AT)
"""

FLIGHT_CODE_CLEANUP_SQL = CURRENT_CTE + r""",
cleaned AS (
  SELECT LEG_ID, upper(regexp_replace(ORIGIN, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS o,
         upper(regexp_replace(DEST, '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS d FROM cur
),
known AS (SELECT IATA_CODE AS code FROM airports WHERE TYPE IS DISTINCT FROM 'closed' AND IATA_CODE IS NOT NULL),
found AS (
  SELECT LEG_ID, o, d, CASE WHEN o IN (SELECT code FROM known) THEN o END AS origin_code,
         CASE WHEN d IN (SELECT code FROM known) THEN d END AS dest_code FROM cleaned
)
SELECT LEG_ID, origin_code, dest_code, origin_code IS NOT NULL AND dest_code IS NOT NULL AS accepted,
  nullif(concat_ws('; ',
    CASE WHEN origin_code IS NULL THEN CASE WHEN coalesce(o, '') = '' THEN 'origin is missing' ELSE 'origin is unknown' END END,
    CASE WHEN dest_code IS NULL THEN CASE WHEN coalesce(d, '') = '' THEN 'dest is missing' ELSE 'dest is unknown' END END), '') AS reason
FROM found
"""
