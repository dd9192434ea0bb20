"""Reference SQL (DuckDB dialect) for the dashboard views.

Each constant states, in plain SQL over the tables ``flights``, ``airports``
and ``carriers``, what the matching job in :mod:`flightlens.plans.dashboard`
returns. The tests run both and compare. ``round_even(x * 100, 0) / 100`` is
the DuckDB spelling of the half-to-even rounding the jobs use.
"""

# Latest version of every leg, NaN read as NULL.
CURRENT_LEGS_CTE = """
cur AS (
  SELECT * REPLACE (
    CASE WHEN isnan(CRS_DEP_TIME) THEN NULL ELSE CRS_DEP_TIME END AS CRS_DEP_TIME,
    CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END AS DEP_DELAY,
    CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END AS ARR_DELAY,
    CASE WHEN isnan(CANCELLED) THEN NULL ELSE CANCELLED END AS CANCELLED,
    CASE WHEN isnan(DIVERTED) THEN NULL ELSE DIVERTED END AS DIVERTED,
    CASE WHEN isnan(AIR_TIME) THEN NULL ELSE AIR_TIME END AS AIR_TIME,
    CASE WHEN isnan(CARRIER_DELAY) THEN NULL ELSE CARRIER_DELAY END AS CARRIER_DELAY,
    CASE WHEN isnan(WEATHER_DELAY) THEN NULL ELSE WEATHER_DELAY END AS WEATHER_DELAY,
    CASE WHEN isnan(NAS_DELAY) THEN NULL ELSE NAS_DELAY END AS NAS_DELAY,
    CASE WHEN isnan(SECURITY_DELAY) THEN NULL ELSE SECURITY_DELAY END AS SECURITY_DELAY,
    CASE WHEN isnan(LATE_AIRCRAFT_DELAY) THEN NULL ELSE LATE_AIRCRAFT_DELAY END
      AS LATE_AIRCRAFT_DELAY)
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY LEG_ID ORDER BY LOADED_AT DESC) = 1
)"""

# Active legs: current legs not cancelled (a NULL flag stays), with the usual
# derived columns.
ACTIVE_LEGS_CTE = "WITH" + CURRENT_LEGS_CTE + """,
act AS (
  SELECT *,
    OP_CARRIER || CAST(OP_CARRIER_FL_NUM AS VARCHAR) AS FULL_FL_NUM,
    ORIGIN || '-' || DEST AS ROUTE,
    CAST(floor(CRS_DEP_TIME / 100) * 60 + (CRS_DEP_TIME - floor(CRS_DEP_TIME / 100) * 100)
         AS INTEGER) AS M
  FROM cur WHERE CANCELLED IS DISTINCT FROM 1
),
served AS (
  SELECT * FROM airports WHERE IATA_CODE IS NOT NULL AND TYPE IS DISTINCT FROM 'closed'
),
named AS (
  SELECT act.*, coalesce(c.NAME, act.OP_CARRIER) AS carrier
  FROM act LEFT JOIN carriers c ON c.CODE = act.OP_CARRIER
),
stated AS (
  SELECT act.*, s.state
  FROM act JOIN (
    SELECT IATA_CODE, nullif(regexp_extract(ISO_REGION, 'US-([A-Z0-9]{2})', 1), '') AS state
    FROM served) s
  ON s.IATA_CODE = act.ORIGIN
  WHERE s.state IS NOT NULL
)
"""

CARRIER_DELAYS_SQL = ACTIVE_LEGS_CTE + """
SELECT carrier, round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay
FROM named GROUP BY carrier
"""

TEMPORAL_DELAYS_SQL = ACTIVE_LEGS_CTE + """
SELECT CAST(month(FL_DATE) AS INTEGER) AS month, CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS day_of_week,
       round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay,
       count(DEP_DELAY) AS total_flights
FROM act GROUP BY 1, 2
"""

AIRPORT_MONTHLY_SQL = ACTIVE_LEGS_CTE + """
SELECT ORIGIN AS airport_code, CAST(month(FL_DATE) AS INTEGER) AS month,
       count(*) AS departures, round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay
FROM act WHERE ORIGIN IS NOT NULL GROUP BY 1, 2
"""

AIRPORT_STATS_SQL = ACTIVE_LEGS_CTE + """,
dep AS (
  SELECT ORIGIN AS code, count(FULL_FL_NUM) AS vol, avg(DEP_DELAY) AS d
  FROM act WHERE ORIGIN IS NOT NULL GROUP BY 1
),
late_day AS (
  SELECT ORIGIN AS code, FL_DATE, count(DISTINCT FULL_FL_NUM) AS n
  FROM act WHERE ORIGIN IS NOT NULL AND DEP_DELAY > 10 GROUP BY 1, 2
),
late AS (SELECT code, avg(n) AS l FROM late_day GROUP BY 1),
arr AS (SELECT DEST AS code, count(*) AS a FROM act WHERE DEST IS NOT NULL GROUP BY 1)
SELECT dep.code AS airport_code, s.NAME AS airport_name, s.MUNICIPALITY AS city,
       s.LATITUDE AS latitude, s.LONGITUDE AS longitude, dep.vol AS departure_volume,
       round_even(dep.vol / 365.0 * 100, 0) / 100 + 0.0 AS avg_daily_flights,
       coalesce(round_even(late.l * 100, 0) / 100 + 0.0, 0.0) AS avg_daily_late_flights,
       dep.vol + coalesce(arr.a, 0) AS total_traffic,
       round_even(dep.d * 100, 0) / 100 + 0.0 AS avg_dep_delay
FROM dep LEFT JOIN late USING (code) LEFT JOIN arr USING (code)
LEFT JOIN served s ON s.IATA_CODE = dep.code
"""

AIRPORT_TOP_ROUTES_SQL = ACTIVE_LEGS_CTE + """,
r AS (
  SELECT ORIGIN, DEST, count(DEP_DELAY) AS total_flights,
         round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay
  FROM act WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL GROUP BY 1, 2
  HAVING count(DEP_DELAY) >= 100
)
SELECT * FROM (
  SELECT ORIGIN AS airport_code, DEST AS dest, avg_dep_delay, total_flights,
         CAST(row_number() OVER (PARTITION BY ORIGIN ORDER BY avg_dep_delay DESC, DEST) AS INTEGER)
           AS rank
  FROM r) WHERE rank <= 10
"""

BUSIEST_ROUTES_SQL = ACTIVE_LEGS_CTE + """,
w AS (
  SELECT ROUTE AS route, count(FULL_FL_NUM) AS route_weight
  FROM act WHERE ROUTE IS NOT NULL GROUP BY 1
),
late_day AS (
  SELECT ROUTE AS route, FL_DATE, count(DISTINCT FULL_FL_NUM) AS n
  FROM act WHERE ROUTE IS NOT NULL AND DEP_DELAY > 10 GROUP BY 1, 2
),
late AS (SELECT route, avg(n) AS l FROM late_day GROUP BY 1),
ranked AS (
  SELECT route, route_weight,
         CAST(row_number() OVER (ORDER BY route_weight DESC, route) AS INTEGER) AS rank
  FROM w
)
SELECT route, route_weight, coalesce(round_even(late.l * 100, 0) / 100 + 0.0, 0.0)
         AS avg_daily_late_flights,
       round_even(route_weight / 365.0 * 100, 0) / 100 + 0.0 AS avg_daily_flights, rank
FROM ranked LEFT JOIN late USING (route) WHERE rank <= 150
"""

ROUTE_DAILY_LATE_FLIGHTS_SQL = ACTIVE_LEGS_CTE + """,
late_day AS (
  SELECT ROUTE AS route, FL_DATE, count(DISTINCT FULL_FL_NUM) AS n
  FROM act WHERE ROUTE IS NOT NULL AND DEP_DELAY > 10 GROUP BY 1, 2
)
SELECT route, count(*) AS late_days, round_even(avg(n) * 100, 0) / 100 + 0.0
  AS avg_daily_late_flights
FROM late_day GROUP BY 1
"""

_CAUSE_AGGS = ",\n".join(
    f"  count(*) FILTER (WHERE {col} > 0) AS {p}_delay_total_volume,\n"
    f"  coalesce(round_even(avg({col}) FILTER (WHERE {col} > 0) * 100, 0) / 100 + 0.0, 0.0)"
    f" AS avg_{p}_delay_total_delay"
    for p, col in [("carrier", "CARRIER_DELAY"), ("late_aircraft", "LATE_AIRCRAFT_DELAY"),
                   ("nas", "NAS_DELAY"), ("weather", "WEATHER_DELAY"),
                   ("security", "SECURITY_DELAY")])

DELAY_CAUSES_SQL = ACTIVE_LEGS_CTE + f"""
SELECT carrier, CAST(month(FL_DATE) AS INTEGER) AS month,
{_CAUSE_AGGS}
FROM named WHERE OP_CARRIER IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'All Carriers' AS carrier, CAST(month(FL_DATE) AS INTEGER) AS month,
{_CAUSE_AGGS}
FROM named GROUP BY 2
"""

STATE_DELAY_CAUSES_SQL = ACTIVE_LEGS_CTE + f""",
sn AS (
  SELECT stated.*, coalesce(c.NAME, stated.OP_CARRIER) AS carrier
  FROM stated LEFT JOIN carriers c ON c.CODE = stated.OP_CARRIER
)
SELECT state, carrier, CAST(month(FL_DATE) AS INTEGER) AS month,
{_CAUSE_AGGS}
FROM sn WHERE OP_CARRIER IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT state, 'All Carriers' AS carrier, CAST(month(FL_DATE) AS INTEGER) AS month,
{_CAUSE_AGGS}
FROM sn GROUP BY 1, 3
"""

HOURLY_DELAYS_SQL = ACTIVE_LEGS_CTE + """
SELECT CAST(least(greatest(floor(M / 60), 0), 23) AS INTEGER) AS x,
       round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay, count(*) AS count
FROM act WHERE DEP_DELAY IS NOT NULL AND CRS_DEP_TIME IS NOT NULL GROUP BY 1
"""

DEPARTURE_TIME_BINS_SQL = ACTIVE_LEGS_CTE + """,
pts AS (
  SELECT 'sin' AS key, sin(2 * pi() * M / 1440) AS s, DEP_DELAY FROM act
  WHERE DEP_DELAY IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
  UNION ALL
  SELECT 'cos' AS key, cos(2 * pi() * M / 1440) AS s, DEP_DELAY FROM act
  WHERE DEP_DELAY IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
),
rng AS (SELECT key, min(s) AS lo, max(s) AS hi FROM pts GROUP BY 1),
binned AS (
  SELECT p.key, p.s, p.DEP_DELAY,
         1 + (SELECT count(*) FROM range(1, 50) e(k) WHERE k * ((r.hi - r.lo) / 50) + r.lo < p.s)
           AS bin
  FROM pts p JOIN rng r USING (key)
)
SELECT key, CAST(bin AS INTEGER) AS bin, round_even(avg(s) * 10000, 0) / 10000 + 0.0 AS x,
       round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay, count(*) AS count
FROM binned GROUP BY 1, 2
"""

STATE_CARRIER_DELAYS_SQL = ACTIVE_LEGS_CTE + """
SELECT state, coalesce(c.NAME, stated.OP_CARRIER) AS carrier,
       round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay
FROM stated LEFT JOIN carriers c ON c.CODE = stated.OP_CARRIER GROUP BY 1, 2
"""

STATE_TEMPORAL_DELAYS_SQL = ACTIVE_LEGS_CTE + """
SELECT state, CAST(month(FL_DATE) AS INTEGER) AS month,
       CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS day_of_week,
       round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay,
       count(DEP_DELAY) AS total_flights
FROM stated GROUP BY 1, 2, 3
"""

STATE_AIRPORT_STATS_SQL = ACTIVE_LEGS_CTE + """,
dep AS (
  SELECT state, ORIGIN AS code, count(FULL_FL_NUM) AS vol, avg(DEP_DELAY) AS d
  FROM stated GROUP BY 1, 2
),
late_day AS (
  SELECT state, ORIGIN AS code, FL_DATE, count(DISTINCT FULL_FL_NUM) AS n
  FROM stated WHERE DEP_DELAY > 10 GROUP BY 1, 2, 3
),
late AS (SELECT state, code, avg(n) AS l FROM late_day GROUP BY 1, 2),
arr AS (SELECT state, DEST AS code, count(*) AS a FROM stated WHERE DEST IS NOT NULL GROUP BY 1, 2)
SELECT dep.state, dep.code AS airport_code, s.NAME AS airport_name, s.MUNICIPALITY AS city,
       s.LATITUDE AS latitude, s.LONGITUDE AS longitude, dep.vol AS departure_volume,
       round_even(dep.vol / 365.0 * 100, 0) / 100 + 0.0 AS avg_daily_flights,
       coalesce(round_even(late.l * 100, 0) / 100 + 0.0, 0.0) AS avg_daily_late_flights,
       dep.vol + coalesce(arr.a, 0) AS total_traffic,
       round_even(dep.d * 100, 0) / 100 + 0.0 AS avg_dep_delay
FROM dep LEFT JOIN late USING (state, code) LEFT JOIN arr USING (state, code)
LEFT JOIN served s ON s.IATA_CODE = dep.code
"""

STATE_BUSIEST_ROUTES_SQL = ACTIVE_LEGS_CTE + """,
w AS (
  SELECT state, ROUTE AS route, count(FULL_FL_NUM) AS route_weight
  FROM stated WHERE ROUTE IS NOT NULL GROUP BY 1, 2
),
late_day AS (
  SELECT state, ROUTE AS route, FL_DATE, count(DISTINCT FULL_FL_NUM) AS n
  FROM stated WHERE ROUTE IS NOT NULL AND DEP_DELAY > 10 GROUP BY 1, 2, 3
),
late AS (SELECT state, route, avg(n) AS l FROM late_day GROUP BY 1, 2),
ranked AS (
  SELECT state, route, route_weight,
         CAST(row_number() OVER (PARTITION BY state ORDER BY route_weight DESC, route) AS INTEGER)
           AS rank
  FROM w
)
SELECT state, route, route_weight,
       coalesce(round_even(late.l * 100, 0) / 100 + 0.0, 0.0) AS avg_daily_late_flights,
       round_even(route_weight / 365.0 * 100, 0) / 100 + 0.0 AS avg_daily_flights, rank
FROM ranked LEFT JOIN late USING (state, route) WHERE rank <= 50
"""

ROUTE_SEARCH_SQL = ACTIVE_LEGS_CTE + """
SELECT ORIGIN AS origin, DEST AS dest, count(DEP_DELAY) AS total_flights,
       round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay
FROM act WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL GROUP BY 1, 2
"""

ACTIVE_FLIGHT_COUNT_SQL = ACTIVE_LEGS_CTE + "SELECT count(*) AS legs FROM act"

# --- views derived from the airport and route views ---------------------------------

# airport_stats and busiest_routes as the CTEs ``stats`` and ``busiest``.
STATS_AND_ROUTES_CTE = ACTIVE_LEGS_CTE + """,
dep AS (
  SELECT ORIGIN AS code, count(FULL_FL_NUM) AS vol, avg(DEP_DELAY) AS d
  FROM act WHERE ORIGIN IS NOT NULL GROUP BY 1
),
late_day AS (
  SELECT ORIGIN AS code, FL_DATE, count(DISTINCT FULL_FL_NUM) AS n
  FROM act WHERE ORIGIN IS NOT NULL AND DEP_DELAY > 10 GROUP BY 1, 2
),
late AS (SELECT code, avg(n) AS l FROM late_day GROUP BY 1),
arr AS (SELECT DEST AS code, count(*) AS a FROM act WHERE DEST IS NOT NULL GROUP BY 1),
stats AS (
  SELECT dep.code AS airport_code, s.NAME AS airport_name, s.LATITUDE AS latitude,
         s.LONGITUDE AS longitude, dep.vol + coalesce(arr.a, 0) AS total_traffic,
         coalesce(round_even(late.l * 100, 0) / 100 + 0.0, 0.0) AS avg_daily_late_flights,
         round_even(dep.d * 100, 0) / 100 + 0.0 AS avg_dep_delay
  FROM dep LEFT JOIN late USING (code) LEFT JOIN arr USING (code)
  LEFT JOIN served s ON s.IATA_CODE = dep.code
),
rw AS (
  SELECT ROUTE AS route, ORIGIN AS origin, DEST AS dest, count(FULL_FL_NUM) AS route_weight
  FROM act WHERE ROUTE IS NOT NULL GROUP BY 1, 2, 3
),
busiest AS (
  SELECT * FROM (
    SELECT route, origin, dest, route_weight,
           CAST(row_number() OVER (ORDER BY route_weight DESC, route) AS INTEGER) AS rank
    FROM rw) WHERE rank <= 150
),
ranked_traffic AS (
  SELECT total_traffic, row_number() OVER (ORDER BY total_traffic) - 1 AS idx,
         count(*) OVER () AS n
  FROM stats
),
classes AS (
  SELECT s.airport_code, s.total_traffic, t.total_traffic AS threshold,
         s.total_traffic >= t.total_traffic AS is_hub,
         coalesce(contains(lower(s.airport_name), 'international'), false) AS is_international
  FROM stats s, (SELECT total_traffic FROM ranked_traffic WHERE idx = floor(0.75 * n)) t
),
endpoints AS (
  SELECT b.route, b.rank, b.route_weight, b.origin, b.dest,
         o.latitude AS origin_latitude, o.longitude AS origin_longitude,
         d.latitude AS dest_latitude, d.longitude AS dest_longitude
  FROM busiest b JOIN stats o ON o.airport_code = b.origin
  JOIN stats d ON d.airport_code = b.dest
  WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL
    AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
),
boards AS (
  SELECT * FROM (
    SELECT board, CAST(row_number() OVER (PARTITION BY board
                       ORDER BY value DESC NULLS LAST, airport_code) AS INTEGER) AS rank,
           airport_code, value
    FROM (
      SELECT 'traffic' AS board, airport_code, CAST(total_traffic AS DOUBLE) AS value FROM stats
      UNION ALL SELECT 'delay', airport_code, avg_dep_delay FROM stats
      UNION ALL SELECT 'late', airport_code, coalesce(avg_daily_late_flights, 0.0) FROM stats))
  WHERE rank <= 5
)
"""

_CLASS = """CASE WHEN is_hub AND is_international THEN 'major international hub'
            WHEN is_hub THEN 'major domestic hub'
            WHEN is_international THEN 'international airport'
            ELSE 'regional airport' END"""

CLASSIFY_AIRPORTS_SQL = STATS_AND_ROUTES_CTE + f"""
SELECT airport_code, total_traffic, threshold, is_hub, is_international,
       {_CLASS} AS airport_class
FROM classes
"""

AIRPORT_LEADERBOARDS_SQL = STATS_AND_ROUTES_CTE + "SELECT * FROM boards"

LEADERBOARD_RANGES_SQL = STATS_AND_ROUTES_CTE + """
SELECT min(s.avg_dep_delay) FILTER (WHERE b.board = 'delay') AS min_delay,
       max(s.avg_dep_delay) FILTER (WHERE b.board = 'delay') AS max_delay,
       min(s.total_traffic) FILTER (WHERE b.board = 'delay') AS min_traffic,
       max(s.total_traffic) FILTER (WHERE b.board = 'delay') AS max_traffic,
       min(coalesce(s.avg_daily_late_flights, 0.0)) FILTER (WHERE b.board = 'late')
         AS min_daily_late,
       max(coalesce(s.avg_daily_late_flights, 0.0)) FILTER (WHERE b.board = 'late')
         AS max_daily_late
FROM boards b JOIN stats s USING (airport_code)
"""

ROUTE_ENDPOINTS_SQL = STATS_AND_ROUTES_CTE + "SELECT * FROM endpoints"

TOP_ROUTE_PATTERN_SQL = STATS_AND_ROUTES_CTE + f""",
cls AS (SELECT airport_code, {_CLASS} AS c FROM classes),
top AS (
  SELECT e.route_weight, coalesce(o.c, 'airport') AS oc, coalesce(d.c, 'airport') AS dc
  FROM (SELECT * FROM endpoints ORDER BY rank LIMIT 5) e
  LEFT JOIN cls o ON o.airport_code = e.origin LEFT JOIN cls d ON d.airport_code = e.dest
),
summary AS (
  SELECT CAST(count(*) AS INTEGER) AS routes, min(route_weight) AS min_weight,
         max(route_weight) AS max_weight,
         CAST(count(*) FILTER (WHERE contains(oc, 'major') AND contains(dc, 'major'))
              AS INTEGER) AS hub_routes,
         CAST(count(*) FILTER (WHERE contains(oc, 'international')
                               OR contains(dc, 'international')) AS INTEGER)
           AS international_routes
  FROM top
)
SELECT *, CASE WHEN hub_routes >= 4 THEN 'hub_to_hub'
               WHEN international_routes >= 4 THEN 'international'
               ELSE 'mixed' END AS pattern
FROM summary
"""

TEMPORAL_DEVIATION_SQL = ACTIVE_LEGS_CTE + """,
cells AS (
  SELECT CAST(month(FL_DATE) AS INTEGER) AS month,
         CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS day_of_week,
         round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay
  FROM act GROUP BY 1, 2
),
s AS (SELECT avg(avg_dep_delay) AS m, min(avg_dep_delay) AS lo, max(avg_dep_delay) AS hi
      FROM cells)
SELECT month, day_of_week, avg_dep_delay, m AS mean_delay, avg_dep_delay - m AS deviation,
       greatest(abs(lo - m), abs(hi - m)) AS max_abs_deviation,
       coalesce(abs(avg_dep_delay - m) > greatest(abs(lo - m), abs(hi - m)) / 2, false)
         AS highlighted
FROM cells, s
"""

DIMENSION_VALUES_SQL = ACTIVE_LEGS_CTE + """,
vals AS (
  SELECT DISTINCT 'state' AS dimension, state AS value, 0 AS o, 0 AS num FROM stated
  UNION SELECT DISTINCT 'month', CAST(month(FL_DATE) AS VARCHAR), 0, month(FL_DATE) FROM act
  UNION SELECT DISTINCT 'carrier', carrier, 1, 0 FROM named WHERE OP_CARRIER IS NOT NULL
  UNION SELECT 'carrier', 'All Carriers', 0, 0
)
SELECT dimension,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY o, num, value COLLATE "C") - 1
            AS INTEGER) AS position,
       value
FROM vals
"""

DELAY_CAUSES_LONG_SQL = "WITH causes AS (" + DELAY_CAUSES_SQL + """)
SELECT carrier, month, cause, volume, delay FROM causes, LATERAL (VALUES
  ('Carrier', carrier_delay_total_volume, avg_carrier_delay_total_delay),
  ('Late Aircraft', late_aircraft_delay_total_volume, avg_late_aircraft_delay_total_delay),
  ('NAS', nas_delay_total_volume, avg_nas_delay_total_delay),
  ('Weather', weather_delay_total_volume, avg_weather_delay_total_delay),
  ('Security', security_delay_total_volume, avg_security_delay_total_delay)
) v(cause, volume, delay)
"""

_BUSIEST_ORIGIN = """
busiest_origin AS (
  SELECT ORIGIN AS code FROM act WHERE ORIGIN IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)"""

AIRPORT_MONTHLY_LOOKUP_SQL = ACTIVE_LEGS_CTE + "," + _BUSIEST_ORIGIN + """
SELECT ORIGIN AS airport_code, CAST(month(FL_DATE) AS INTEGER) AS month,
       count(*) AS departures, round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay
FROM act WHERE ORIGIN = (SELECT code FROM busiest_origin) GROUP BY 1, 2
"""

ROUTES_TOUCHING_AIRPORT_SQL = STATS_AND_ROUTES_CTE + "," + _BUSIEST_ORIGIN + """
SELECT route, rank,
       coalesce(origin = (SELECT code FROM busiest_origin)
                OR dest = (SELECT code FROM busiest_origin), false) AS touches
FROM busiest
"""

STATE_DEPARTURE_TIME_BINS_SQL = ACTIVE_LEGS_CTE + """,
pts AS (
  SELECT state, 'sin' AS key, sin(2 * pi() * M / 1440) AS s, DEP_DELAY FROM stated
  WHERE DEP_DELAY IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
  UNION ALL
  SELECT state, 'cos' AS key, cos(2 * pi() * M / 1440) AS s, DEP_DELAY FROM stated
  WHERE DEP_DELAY IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
),
rng AS (SELECT state, key, min(s) AS lo, max(s) AS hi FROM pts GROUP BY 1, 2),
binned AS (
  SELECT p.state, p.key, p.s, p.DEP_DELAY,
         1 + (SELECT count(*) FROM range(1, 50) e(k) WHERE k * ((r.hi - r.lo) / 50) + r.lo < p.s)
           AS bin
  FROM pts p JOIN rng r USING (state, key)
),
bins AS (
  SELECT state, key, CAST(bin AS INTEGER) AS bin,
         round_even(avg(s) * 10000, 0) / 10000 + 0.0 AS x,
         round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay, count(*) AS count
  FROM binned GROUP BY 1, 2, 3
),
hours AS (
  SELECT state, 'hour' AS key, CAST(least(greatest(floor(M / 60), 0), 23) AS INTEGER) AS bin,
         round_even(avg(DEP_DELAY) * 100, 0) / 100 + 0.0 AS avg_dep_delay, count(*) AS count
  FROM stated WHERE DEP_DELAY IS NOT NULL AND CRS_DEP_TIME IS NOT NULL GROUP BY 1, 2, 3
)
SELECT state, key, bin, x, avg_dep_delay, count FROM bins
UNION ALL
SELECT state, key, bin, CAST(bin AS DOUBLE) AS x, avg_dep_delay, count FROM hours
"""

AIRPORT_ROUTE_LOOKUP_SQL = ACTIVE_LEGS_CTE + "," + _BUSIEST_ORIGIN + ",\ntop_routes AS (" \
    + AIRPORT_TOP_ROUTES_SQL + """)
SELECT airport_code, dest, avg_dep_delay, total_flights, rank FROM top_routes
WHERE airport_code = (SELECT code FROM busiest_origin)
"""

DELAY_CAUSES_LOOKUP_SQL = "WITH long AS (" + DELAY_CAUSES_LONG_SQL + """)
SELECT carrier, month, cause, volume, delay FROM long
WHERE carrier = 'All Carriers' AND month = (SELECT min(month) FROM long)
"""

STATE_INDEX_SQL = ACTIVE_LEGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY state) - 1 AS INTEGER) AS position, state
FROM (SELECT DISTINCT state FROM stated WHERE state IS NOT NULL)
"""

AIRPORT_DISRUPTION_DAYS_SQL = "WITH" + CURRENT_LEGS_CTE + """,
daily AS (
  SELECT ORIGIN AS airport_code, FL_DATE AS fl_date, count(*) AS legs,
         count(*) FILTER (CANCELLED = 1) AS cancelled,
         count(*) FILTER (CANCELLED = 1 OR DEP_DELAY > 10) AS disrupted
  FROM cur WHERE ORIGIN IS NOT NULL GROUP BY 1, 2
)
SELECT airport_code, fl_date, legs, cancelled, disrupted,
       legs * sum(disrupted) OVER before / sum(legs) OVER before AS expected
FROM daily
WINDOW before AS (PARTITION BY airport_code ORDER BY fl_date
                  RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""
