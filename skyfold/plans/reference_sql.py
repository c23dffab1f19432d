"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each constant is an independent statement of what one job returns, over the
landing tables registered as views under their table names. The tests run
them in DuckDB and compare with the Spark jobs. They are written from the
report definitions, not from the Spark code, and share only the parsing CTE.
"""

from __future__ import annotations

# (1-based position, name) of the 14 integer fields of an on-time line.
_INT_FIELDS = (
    (1, "year"), (2, "month"), (3, "day"), (5, "dep_time"), (6, "crs_dep_time"), (7, "arr_time"),
    (8, "crs_arr_time"), (10, "flight_num"), (12, "actual_elapsed"), (13, "crs_elapsed"),
    (15, "arr_delay"), (16, "dep_delay"), (19, "distance"), (23, "cancellation_code"),
)
# Header names of those fields, in the same order.
_INT_HEADERS = (
    "Year", "Month", "DayofMonth", "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "FlightNum",
    "ActualElapsedTime", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance", "CancellationCode",
)


def _status(expr: str) -> str:
    return f"CASE WHEN {expr} = '0' THEN 'OnTime' WHEN {expr} = '1' THEN 'Cancel' ELSE 'Unknown' END"


def _checked_lines(signed: bool) -> str:
    pattern = "-?[0-9]+" if signed else "[0-9]+"
    ints = ",\n    ".join(
        f"CASE WHEN regexp_full_match(f[{p}], '{pattern}') THEN TRY_CAST(f[{p}] AS INTEGER) END AS {n}"
        for p, n in _INT_FIELDS
    )
    unsigned_date = ",\n    ".join(
        f"CASE WHEN regexp_full_match(f[{p}], '[0-9]+') THEN TRY_CAST(f[{p}] AS INTEGER) END AS d_{n}"
        for p, n in _INT_FIELDS[:3]
    )
    ok = " AND ".join(f"{n} IS NOT NULL" for _, n in _INT_FIELDS)
    return f"""s AS (
  SELECT line_id, file_name, line_no, received_at, line, string_split(line, ',') AS f FROM ontime_lines
), c AS (
  SELECT *, len(f) AS n_fields,
    {ints},
    {unsigned_date}
  FROM s
), d AS (
  SELECT *,
    CASE WHEN d_month BETWEEN 1 AND 12 AND d_day >= 1 THEN try(make_date(d_year, d_month, d_day)) END AS flight_date
  FROM c
), v AS (
  SELECT *, (n_fields = 29 AND flight_date IS NOT NULL AND {ok}) AS valid FROM d
)"""


def _parsed(signed: bool) -> str:
    return f"""WITH {_checked_lines(signed)}
SELECT line_id, flight_date, dep_time, crs_dep_time, arr_time, crs_arr_time, f[9] AS carrier,
       flight_num, actual_elapsed, crs_elapsed, arr_delay, dep_delay, f[17] AS origin, f[18] AS dest,
       distance, {_status('f[22]')} AS cancelled, cancellation_code,
       struct_pack(carrier := {_status('f[25]')}, weather := {_status('f[26]')}, nas := {_status('f[27]')},
                   security := {_status('f[28]')}, late_aircraft := {_status('f[29]')}) AS delays
FROM v WHERE valid"""


def _errors() -> str:
    int_rows = "\n  UNION ALL\n  ".join(
        f"SELECT line_id, line, '{h}' AS field, 'Int Not Parseable' AS error FROM v "
        f"WHERE n_fields = 29 AND {n} IS NULL"
        for (_, n), h in zip(_INT_FIELDS, _INT_HEADERS)
    )
    return f"""WITH {_checked_lines(False)}, e AS (
  SELECT line_id, line, 'line' AS field, 'Wrong Field Count' AS error FROM v WHERE n_fields <> 29
  UNION ALL
  {int_rows}
  UNION ALL
  SELECT line_id, line, 'Date' AS field, 'Date Not Parseable' AS error FROM v
  WHERE n_fields = 29 AND flight_date IS NULL
)"""


PARSE_FLIGHT_LINES_SQL = _parsed(False)
PARSE_FLIGHT_LINES_SIGNED_SQL = _parsed(True)
FLIGHT_LINE_ERRORS_SQL = _errors() + "\nSELECT line_id, line, field, error FROM e"
ERROR_COUNTS_BY_MESSAGE_SQL = _errors() + """
SELECT error, CAST(count(*) AS BIGINT) AS error_rows, CAST(count(DISTINCT line_id) AS BIGINT) AS lines
FROM e GROUP BY error"""
ERROR_COUNTS_BY_FIELD_SQL = _errors() + """
SELECT field, CAST(count(*) AS BIGINT) AS error_rows FROM e GROUP BY field"""

STAGING_SQL = "WITH s AS (SELECT line_id, file_name, line_no, string_split(line, ',') AS f FROM ontime_lines)\n" \
    "SELECT line_id, file_name, line_no, CAST(len(f) AS INTEGER) AS n_fields, " + \
    ", ".join(f"f[{i + 1}] AS f{i}" for i in range(29)) + " FROM s"

WRONG_FIELD_COUNT_SQL = """
SELECT line_id, file_name, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, line
FROM ontime_lines WHERE len(string_split(line, ',')) <> 29"""

DUPLICATE_LINES_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_name) AS BIGINT) AS files,
       min(line_id) AS first_line_id
FROM ontime_lines GROUP BY line HAVING count(*) >= 2"""

LATE_ARRIVING_LINES_SQL = f"""WITH p AS ({_parsed(False)}),
m AS (SELECT l.line_id, l.file_name, l.received_at, p.flight_date,
             CAST(regexp_extract(l.file_name, '_([0-9]{{4}})_([0-9]{{2}})(_resend)?\\.csv$', 1) AS INTEGER) AS fy,
             CAST(regexp_extract(l.file_name, '_([0-9]{{4}})_([0-9]{{2}})(_resend)?\\.csv$', 2) AS INTEGER) AS fm
      FROM p JOIN ontime_lines l USING (line_id))
SELECT line_id, file_name, flight_date, received_at,
       CAST((fy * 12 + fm) - (year(flight_date) * 12 + month(flight_date)) AS INTEGER) AS months_late
FROM m WHERE (fy * 12 + fm) > (year(flight_date) * 12 + month(flight_date))"""

AVERAGE_DISTANCE_BY_ORIGIN_SQL = """
SELECT origin, avg(distance)::DOUBLE AS avg_distance, CAST(count(distance) AS BIGINT) AS legs
FROM flight_legs WHERE distance IS NOT NULL GROUP BY origin"""

CANCELLATION_STATUS_COUNTS_SQL = """
SELECT carrier, cancelled, cancellation_code, CAST(count(*) AS BIGINT) AS legs
FROM flight_legs GROUP BY carrier, cancelled, cancellation_code"""

DELAY_CAUSE_COUNTS_SQL = """
WITH u AS (
  SELECT origin, 'carrier' AS cause, delays.carrier AS status FROM flight_legs WHERE delays IS NOT NULL
  UNION ALL SELECT origin, 'weather', delays.weather FROM flight_legs WHERE delays IS NOT NULL
  UNION ALL SELECT origin, 'nas', delays.nas FROM flight_legs WHERE delays IS NOT NULL
  UNION ALL SELECT origin, 'security', delays.security FROM flight_legs WHERE delays IS NOT NULL
  UNION ALL SELECT origin, 'late_aircraft', delays.late_aircraft FROM flight_legs WHERE delays IS NOT NULL)
SELECT origin, cause, status, CAST(count(*) AS BIGINT) AS legs FROM u GROUP BY origin, cause, status"""

AVERAGE_DELAYS_BY_ROUTE_SQL = """
SELECT origin, dest, CAST(count(*) AS BIGINT) AS legs, avg(dep_delay)::DOUBLE AS avg_dep_delay,
       avg(arr_delay)::DOUBLE AS avg_arr_delay, max(arr_delay) AS max_arr_delay
FROM flight_legs GROUP BY origin, dest"""

ROUTE_DISTANCE_CONFLICTS_SQL = """
SELECT origin, dest, min(distance) AS min_distance, max(distance) AS max_distance,
       CAST(count(DISTINCT distance) AS BIGINT) AS distinct_distances
FROM flight_legs WHERE distance IS NOT NULL GROUP BY origin, dest HAVING count(DISTINCT distance) >= 2"""

BUSIEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY legs DESC, origin, dest) AS INTEGER) AS rank, origin, dest, legs
FROM (SELECT origin, dest, CAST(count(*) AS BIGINT) AS legs FROM flight_legs GROUP BY origin, dest)
ORDER BY legs DESC, origin, dest LIMIT 20"""

LONGEST_ARRIVAL_DELAYS_SQL = """
SELECT origin, CAST(rank AS INTEGER) AS rank, leg_id, flight_num, flight_date, arr_delay FROM (
  SELECT *, row_number() OVER (PARTITION BY origin ORDER BY arr_delay DESC, leg_id) AS rank
  FROM flight_legs WHERE arr_delay IS NOT NULL) WHERE rank <= 3"""

DESTINATION_COUNT_MAP_SQL = """
SELECT origin, map_from_entries(list(struct_pack(k := dest, v := n))) AS dest_counts
FROM (SELECT origin, dest, CAST(count(*) AS BIGINT) AS n FROM flight_legs GROUP BY origin, dest)
GROUP BY origin"""

DISTINCT_FLIGHT_NUMBERS_SQL = """
SELECT origin, CAST(count(*) AS BIGINT) AS legs, CAST(count(DISTINCT flight_num) AS BIGINT) AS distinct_flight_nums
FROM flight_legs GROUP BY origin"""

ROUTE_HEAVY_HITTERS_SQL = """
SELECT origin, dest, CAST(count(*) AS BIGINT) AS legs_estimate FROM flight_legs GROUP BY origin, dest
HAVING count(*) >= 0.01 * (SELECT count(*) FROM flight_legs)"""

DEDUPE_FLIGHT_LEGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY flight_date, dep_time, crs_dep_time, arr_time, crs_arr_time, carrier, flight_num,
                 actual_elapsed, crs_elapsed, arr_delay, dep_delay, origin, dest, distance, cancelled,
                 cancellation_code, delays
    ORDER BY leg_id) AS rn
  FROM flight_legs) WHERE rn = 1"""

LATE_REPORTED_LEGS_SQL = """
SELECT leg_id, flight_date, reported_at,
       CAST(floor(epoch(reported_at - CAST(flight_date AS TIMESTAMP)) / 86400) AS INTEGER) AS lateness_days
FROM flight_legs WHERE reported_at > CAST(flight_date AS TIMESTAMP) + INTERVAL 7 DAY"""

DAILY_ROTATION_PATHS_SQL = f"""
WITH k AS ({DEDUPE_FLIGHT_LEGS_SQL})
SELECT carrier, flight_num, flight_date, CAST(count(*) AS BIGINT) AS legs,
       list_append(list(origin ORDER BY crs_dep_time, leg_id), last(dest ORDER BY crs_dep_time, leg_id)) AS path,
       CAST(count(*) FILTER (WHERE cancelled = 'Cancel') AS BIGINT) AS cancelled_legs
FROM k GROUP BY carrier, flight_num, flight_date"""

DEPARTURE_ARRIVAL_TIMES_SQL = """
WITH t AS (
  SELECT leg_id, crs_elapsed,
         CASE WHEN dep_time BETWEEN 0 AND 2400 AND dep_time % 100 <= 59
              THEN CAST(flight_date AS TIMESTAMP) + to_minutes(CAST((dep_time // 100) * 60 + dep_time % 100 AS BIGINT))
         END AS departure_ts
  FROM flight_legs)
SELECT leg_id, departure_ts, departure_ts + to_minutes(CAST(crs_elapsed AS BIGINT)) AS arrival_ts FROM t"""

GHOST_RATE_SQL = """
SELECT carrier, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS legs, CAST(count(*) FILTER (WHERE arr_time = -1) AS BIGINT) AS ghosts,
       count(*) FILTER (WHERE arr_time = -1) / count(*) AS ghost_share
FROM flight_legs GROUP BY ALL"""

LATEST_FUEL_PRICES_SQL = """
SELECT year, month, arg_max(price, published_at) AS price, max(published_at) AS published_at,
       CAST(count(DISTINCT published_at) AS BIGINT) AS versions
FROM fuel_prices GROUP BY year, month"""

FUEL_PRICE_GAPS_SQL = """
WITH m AS (SELECT DISTINCT year * 12 + month - 1 AS idx FROM fuel_prices),
r AS (SELECT unnest(range((SELECT min(idx) FROM m) + 1, (SELECT max(idx) FROM m))) AS idx)
SELECT CAST(idx // 12 AS INTEGER) AS year, CAST(idx % 12 + 1 AS INTEGER) AS month
FROM r WHERE idx NOT IN (SELECT idx FROM m)"""

FUEL_PRICE_RESTATEMENTS_SQL = """
WITH u AS (SELECT DISTINCT year, month, price, published_at FROM fuel_prices)
SELECT year, month, arg_min(price, published_at) AS first_price, arg_max(price, published_at) AS latest_price,
       CAST(count(DISTINCT published_at) AS BIGINT) AS versions
FROM u GROUP BY year, month HAVING count(DISTINCT price) >= 2"""

_CURRENT_PRICES = "SELECT year, month, arg_max(price, published_at) AS price FROM fuel_prices GROUP BY year, month"


def _monthly_cost(source: str, key: str) -> str:
    return f"""
SELECT {key}, y AS year, m AS month, total_distance, p.price, total_distance * p.price AS cost FROM (
  SELECT {key}, CAST(year(flight_date) AS INTEGER) AS y, CAST(month(flight_date) AS INTEGER) AS m,
         CAST(sum(distance) AS BIGINT) AS total_distance
  FROM {source} WHERE distance IS NOT NULL GROUP BY ALL) t
JOIN ({_CURRENT_PRICES}) p ON p.year = t.y AND p.month = t.m"""


MONTHLY_FUEL_COST_SQL = _monthly_cost("flight_legs", "origin")

_CHEAPEST = """
SELECT origin, arg_min(year, (cost, year, month)) AS year, arg_min(month, (cost, year, month)) AS month,
       min(cost) AS cost FROM mc GROUP BY origin"""

CHEAPEST_FUEL_MONTH_SQL = f"WITH mc AS ({MONTHLY_FUEL_COST_SQL}){_CHEAPEST}"

CHEAPEST_FUEL_MONTH_FROM_CSV_SQL = (
    f"WITH fl AS ({_parsed(False)}), mc AS ({_monthly_cost('fl', 'origin')}){_CHEAPEST}"
)

MIN_FUEL_COST_SQL = f"""WITH mc AS ({MONTHLY_FUEL_COST_SQL})
SELECT origin, min_cost, CAST(row_number() OVER (ORDER BY min_cost, origin) AS INTEGER) AS rank
FROM (SELECT origin, min(cost) AS min_cost FROM mc GROUP BY origin) ORDER BY rank"""

ANNUAL_FUEL_COST_SQL = f"""WITH mc AS ({MONTHLY_FUEL_COST_SQL})
SELECT origin, year, sum(cost) AS annual_cost, CAST(count(*) AS BIGINT) AS priced_months
FROM mc GROUP BY origin, year"""

FUEL_COST_BY_CARRIER_SQL = f"""WITH mc AS ({_monthly_cost('flight_legs', 'carrier')})
SELECT carrier, year, month, total_distance, cost FROM mc"""

UNPRICED_FLIGHT_MONTHS_SQL = """
SELECT origin, year, month, legs, total_distance FROM (
  SELECT origin, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS legs, CAST(coalesce(sum(distance), 0) AS BIGINT) AS total_distance
  FROM flight_legs GROUP BY ALL) t
WHERE NOT EXISTS (SELECT 1 FROM fuel_prices p WHERE p.year = t.year AND p.month = t.month)"""

_BANDS = """
  CASE WHEN passenger.age IS NULL THEN NULL WHEN passenger.age <= 12 THEN 'Child'
       WHEN passenger.age <= 20 THEN 'Young' WHEN passenger.age <= 65 THEN 'Adult' ELSE 'Elder' END AS age_band,
  CASE WHEN passenger.revenue IS NULL THEN NULL WHEN isnan(passenger.revenue) THEN 'High'
       WHEN passenger.revenue <= 150 THEN 'Low' WHEN passenger.revenue <= 300 THEN 'Medium'
       ELSE 'High' END AS revenue_band"""

PASSENGER_BANDS_SQL = f"SELECT DISTINCT ticket_id, {_BANDS} FROM tickets"


def _statistics(source: str, key: str) -> str:
    """Four counter maps per ``key`` over ticket rows in ``source``."""
    def counter(value: str) -> str:
        return (f"coalesce(map_from_entries(list(struct_pack(k := {value}, v := n)) "
                f"FILTER (WHERE {value} IS NOT NULL)), MAP {{}}::MAP(VARCHAR, BIGINT))")

    def part(value: str) -> str:
        return (f"SELECT {key}, {value}, CAST(count(*) AS BIGINT) AS n FROM b GROUP BY {key}, {value}")

    return f"""b AS (SELECT {key}, passenger.gender AS gender, payer, {_BANDS} FROM {source}),
g AS ({part('gender')}), r AS ({part('revenue_band')}), a AS ({part('age_band')}), p AS ({part('payer')}),
keys AS (SELECT DISTINCT {key} FROM b),
stats AS (
  SELECT k.{key},
    (SELECT {counter('gender')} FROM g WHERE g.{key} = k.{key}) AS gender_counts,
    (SELECT {counter('revenue_band')} FROM r WHERE r.{key} = k.{key}) AS revenue_counts,
    (SELECT {counter('age_band')} FROM a WHERE a.{key} = k.{key}) AS age_counts,
    (SELECT {counter('payer')} FROM p WHERE p.{key} = k.{key}) AS payer_counts
  FROM keys k)"""


TICKET_STATISTICS_BY_FLIGHT_SQL = f"WITH {_statistics('tickets', 'flight_num')} SELECT * FROM stats"
STATISTICS_BY_BATCH_SQL = f"WITH {_statistics('tickets', 'batch_date')} SELECT * FROM stats"

_ATTRIBUTED = """attributed AS (
  SELECT o.origin, t.* FROM tickets t JOIN (SELECT DISTINCT flight_num, origin FROM flight_legs) o
  USING (flight_num))"""

AIRPORT_PASSENGER_STATISTICS_SQL = f"WITH {_ATTRIBUTED}, {_statistics('attributed', 'origin')} SELECT * FROM stats"


def _merged(left: str, right: str) -> str:
    def entries(col: str, side: str) -> str:
        return f"SELECT origin, '{col}' AS dim, unnest(map_keys({col})) AS k, unnest(map_values({col})) AS v FROM {side}"

    parts = " UNION ALL ".join(entries(c, s) for s in (left, right)
                               for c in ("gender_counts", "revenue_counts", "age_counts", "payer_counts"))

    def counter(c: str) -> str:
        return (f"coalesce(map_from_entries(list(struct_pack(k := k, v := v)) FILTER (WHERE dim = '{c}')), "
                f"MAP {{}}::MAP(VARCHAR, BIGINT)) AS {c}")

    return f"""e AS ({parts}),
s AS (SELECT origin, dim, k, CAST(sum(v) AS BIGINT) AS v FROM e GROUP BY ALL),
o AS (SELECT origin FROM {left} UNION SELECT origin FROM {right}),
merged AS (
  SELECT o.origin, {counter('gender_counts')}, {counter('revenue_counts')}, {counter('age_counts')},
         {counter('payer_counts')}
  FROM o LEFT JOIN s USING (origin) GROUP BY o.origin)"""


MERGE_STATISTICS_TABLES_SQL = (
    f"WITH {_ATTRIBUTED}, {_statistics('attributed', 'origin')}, {_merged('airport_stats', 'stats')}\n"
    "SELECT * FROM merged"
)

NETWORK_STATISTICS_TOTALS_SQL = """
WITH e AS (
  SELECT 'gender_counts' AS dim, unnest(map_keys(gender_counts)) AS k, unnest(map_values(gender_counts)) AS v FROM airport_stats
  UNION ALL SELECT 'revenue_counts', unnest(map_keys(revenue_counts)), unnest(map_values(revenue_counts)) FROM airport_stats
  UNION ALL SELECT 'age_counts', unnest(map_keys(age_counts)), unnest(map_values(age_counts)) FROM airport_stats
  UNION ALL SELECT 'payer_counts', unnest(map_keys(payer_counts)), unnest(map_values(payer_counts)) FROM airport_stats),
s AS (SELECT dim, k, CAST(sum(v) AS BIGINT) AS v FROM e GROUP BY ALL)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM airport_stats) AS airports,
  coalesce(map_from_entries(list(struct_pack(k := k, v := v)) FILTER (WHERE dim = 'gender_counts')), MAP {}::MAP(VARCHAR, BIGINT)) AS gender_counts,
  coalesce(map_from_entries(list(struct_pack(k := k, v := v)) FILTER (WHERE dim = 'revenue_counts')), MAP {}::MAP(VARCHAR, BIGINT)) AS revenue_counts,
  coalesce(map_from_entries(list(struct_pack(k := k, v := v)) FILTER (WHERE dim = 'age_counts')), MAP {}::MAP(VARCHAR, BIGINT)) AS age_counts,
  coalesce(map_from_entries(list(struct_pack(k := k, v := v)) FILTER (WHERE dim = 'payer_counts')), MAP {}::MAP(VARCHAR, BIGINT)) AS payer_counts
FROM s"""

TICKET_REVENUE_BY_ORIGIN_SQL = f"""WITH {_ATTRIBUTED}
SELECT origin, CAST(count(*) AS BIGINT) AS tickets,
  CAST(count(*) FILTER (WHERE passenger.revenue IS NOT NULL AND NOT isnan(passenger.revenue)) AS BIGINT) AS tickets_with_revenue,
  coalesce(sum(CAST(passenger.revenue AS DOUBLE)) FILTER (WHERE passenger.revenue IS NOT NULL AND NOT isnan(passenger.revenue)), 0) AS revenue
FROM attributed GROUP BY origin"""

UNMATCHED_TICKETS_SQL = """
SELECT ticket_id, any_value(flight_num) AS flight_num, any_value(batch_date) AS batch_date,
       CAST(count(*) AS BIGINT) AS copies
FROM tickets WHERE flight_num NOT IN (SELECT flight_num FROM flight_legs) GROUP BY ticket_id"""

TICKET_VALIDATION_REPORT_SQL = """
WITH t AS (SELECT ticket_id, any_value(passenger) AS p, any_value(payer) AS payer, count(*) AS copies
           FROM tickets GROUP BY ticket_id)
SELECT ticket_id, 'gender' AS rule, p.gender AS value FROM t WHERE p.gender IS NULL OR length(p.gender) <> 1
UNION ALL SELECT ticket_id, 'age', CAST(p.age AS VARCHAR) FROM t WHERE p.age IS NULL OR p.age < 0
UNION ALL SELECT ticket_id, 'revenue', CASE WHEN isnan(p.revenue) THEN 'NaN' ELSE CAST(p.revenue AS VARCHAR) END FROM t WHERE isnan(p.revenue) OR p.revenue < 0
UNION ALL SELECT ticket_id, 'payer', payer FROM t WHERE payer IS NULL OR payer NOT IN ('Company', 'Personal')
UNION ALL SELECT ticket_id, 'repeated', CAST(copies AS VARCHAR) FROM t WHERE copies > 1"""

UPSERT_AIRPORT_STATISTICS_SQL = (
    "WITH newest AS (SELECT * FROM tickets WHERE batch_date = (SELECT max(batch_date) FROM tickets)), "
    + _ATTRIBUTED.replace("FROM tickets t", "FROM newest t")
    + f", {_statistics('attributed', 'origin')}, {_merged('airport_stats', 'stats')}\n"
    "SELECT origin, (SELECT max(batch_date) FROM tickets) AS as_of, gender_counts, revenue_counts, "
    "age_counts, payer_counts FROM merged"
)

STREAM_DEDUPE_FLIGHT_LINES_SQL = """
SELECT arg_min(line_id, (received_at, line_id)) AS line_id, arg_min(file_name, (received_at, line_id)) AS file_name,
       line FROM ontime_lines GROUP BY line"""

FUEL_COST_AT_KNOWN_PRICES_SQL = f"""
WITH days AS (
  SELECT origin, flight_date, sum(distance) AS flown FROM flight_legs WHERE distance IS NOT NULL GROUP BY ALL
), known AS (
  SELECT d.flight_date, arg_max(p.price, (p.year, p.month, p.published_at)) AS price
  FROM (SELECT DISTINCT flight_date FROM days) d JOIN fuel_prices p ON p.published_at <= CAST(d.flight_date AS TIMESTAMP)
  GROUP BY d.flight_date
), months AS (
  SELECT origin, CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
         CAST(sum(flown) AS BIGINT) AS total_distance,
         CAST(coalesce(sum(flown) FILTER (WHERE price IS NULL), 0) AS BIGINT) AS unpriced_distance,
         coalesce(sum(CAST(flown AS DOUBLE) * price), 0) AS known_cost
  FROM days LEFT JOIN known USING (flight_date) GROUP BY ALL
)
SELECT m.*, f.cost AS final_cost FROM months m
LEFT JOIN ({MONTHLY_FUEL_COST_SQL}) f ON f.origin = m.origin AND f.year = m.year AND f.month = m.month"""

OPERATING_PERIODS_SQL = f"""
WITH legs AS (
  SELECT carrier, flight_num, departure_ts AS ts FROM ({DEDUPE_FLIGHT_LEGS_SQL}) l
  JOIN ({DEPARTURE_ARRIVAL_TIMES_SQL}) t USING (leg_id) WHERE departure_ts IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w > INTERVAL 240 HOUR THEN 1 ELSE 0 END AS starts
  FROM legs WINDOW w AS (PARTITION BY carrier, flight_num ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY carrier, flight_num ORDER BY ts) AS period FROM marked
)
SELECT carrier, flight_num, min(ts) AS first_departure, max(ts) AS last_departure, count(*) AS legs
FROM numbered GROUP BY carrier, flight_num, period"""

ROUTE_MARGINS_SQL = f"""
WITH flown AS (
  SELECT l.*, p.price FROM ({DEDUPE_FLIGHT_LEGS_SQL}) l
  LEFT JOIN ({_CURRENT_PRICES}) p ON p.year = year(flight_date) AND p.month = month(flight_date)
  WHERE cancelled <> 'Cancel'
), paid AS (
  SELECT flight_num, sum(revenue) AS paid FROM (
    SELECT DISTINCT ticket_id, flight_num, CAST(passenger.revenue AS DOUBLE) AS revenue FROM tickets)
  WHERE revenue IS NOT NULL AND NOT isnan(revenue) GROUP BY flight_num
), shares AS (
  SELECT flight_num, paid / count(*) AS share FROM flown JOIN paid USING (flight_num) GROUP BY flight_num, paid
)
SELECT upper(origin) AS origin, upper(dest) AS dest, count(*) AS legs,
       count(*) FILTER (WHERE distance IS NULL OR price IS NULL) AS unpriced_legs,
       coalesce(sum(share), 0) AS revenue, coalesce(sum(distance * price), 0) AS fuel_cost,
       coalesce(sum(share), 0) - coalesce(sum(distance * price), 0) AS margin
FROM flown LEFT JOIN shares USING (flight_num) GROUP BY 1, 2"""

CONSOLIDATE_LEG_RECORDS_SQL = f"""
WITH records AS ({PARSE_FLIGHT_LINES_SIGNED_SQL}), lines AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT flight_date, upper(trim(carrier)) AS carrier, flight_num, upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
           crs_dep_time, dep_time, arr_time, arr_delay, distance, cancelled,
           row_number() OVER (PARTITION BY flight_date, upper(trim(carrier)), flight_num, upper(trim(origin)), upper(trim(dest)), crs_dep_time
                              ORDER BY received_at DESC, line_id DESC) AS place
    FROM records JOIN (SELECT line_id, received_at FROM ontime_lines) USING (line_id)) WHERE place = 1
), filings AS (
  SELECT * EXCLUDE (place) FROM (
    SELECT flight_date, upper(trim(carrier)) AS carrier, flight_num, upper(trim(origin)) AS origin, upper(trim(dest)) AS dest,
           crs_dep_time, dep_time, arr_time, arr_delay, distance, cancelled,
           row_number() OVER (PARTITION BY flight_date, upper(trim(carrier)), flight_num, upper(trim(origin)), upper(trim(dest)), crs_dep_time
                              ORDER BY filed_at DESC, filing_id DESC) AS place
    FROM carrier_filings) WHERE place = 1
)
SELECT flight_date, carrier, flight_num, origin, dest, crs_dep_time,
       coalesce(f.dep_time, l.dep_time) AS dep_time, coalesce(f.arr_time, l.arr_time) AS arr_time,
       coalesce(f.arr_delay, l.arr_delay) AS arr_delay, coalesce(f.distance, l.distance) AS distance,
       coalesce(f.cancelled, l.cancelled) AS cancelled,
       CASE WHEN f.cancelled IS NULL THEN 'lines' WHEN l.cancelled IS NULL THEN 'filings' ELSE 'both' END AS sources,
       list_filter([CASE WHEN f.dep_time <> l.dep_time THEN 'dep_time' END, CASE WHEN f.arr_time <> l.arr_time THEN 'arr_time' END,
                    CASE WHEN f.arr_delay <> l.arr_delay THEN 'arr_delay' END, CASE WHEN f.distance <> l.distance THEN 'distance' END,
                    CASE WHEN f.cancelled <> l.cancelled THEN 'cancelled' END], lambda x: x IS NOT NULL) AS differing
FROM lines l FULL JOIN filings f USING (flight_date, carrier, flight_num, origin, dest, crs_dep_time)"""

# Report name -> reference SQL.
REFERENCE_SQL = {
    "read_flight_csv_staging": STAGING_SQL,
    "parse_flight_lines": PARSE_FLIGHT_LINES_SQL,
    "parse_flight_lines_signed": PARSE_FLIGHT_LINES_SIGNED_SQL,
    "flight_line_errors": FLIGHT_LINE_ERRORS_SQL,
    "error_counts_by_message": ERROR_COUNTS_BY_MESSAGE_SQL,
    "error_counts_by_field": ERROR_COUNTS_BY_FIELD_SQL,
    "wrong_field_count_lines": WRONG_FIELD_COUNT_SQL,
    "duplicate_flight_lines": DUPLICATE_LINES_SQL,
    "late_arriving_lines": LATE_ARRIVING_LINES_SQL,
    "average_distance_by_origin": AVERAGE_DISTANCE_BY_ORIGIN_SQL,
    "cancellation_status_counts": CANCELLATION_STATUS_COUNTS_SQL,
    "delay_cause_counts": DELAY_CAUSE_COUNTS_SQL,
    "average_delays_by_route": AVERAGE_DELAYS_BY_ROUTE_SQL,
    "route_distance_conflicts": ROUTE_DISTANCE_CONFLICTS_SQL,
    "busiest_routes_top_k": BUSIEST_ROUTES_SQL,
    "longest_arrival_delays_per_origin": LONGEST_ARRIVAL_DELAYS_SQL,
    "destination_count_map": DESTINATION_COUNT_MAP_SQL,
    "approx_distinct_flight_numbers_by_origin": DISTINCT_FLIGHT_NUMBERS_SQL,
    "approx_route_heavy_hitters": ROUTE_HEAVY_HITTERS_SQL,
    "dedupe_flight_legs": DEDUPE_FLIGHT_LEGS_SQL,
    "late_reported_legs": LATE_REPORTED_LEGS_SQL,
    "daily_rotation_paths": DAILY_ROTATION_PATHS_SQL,
    "flight_departure_arrival_times": DEPARTURE_ARRIVAL_TIMES_SQL,
    "ghost_rate_by_carrier_month": GHOST_RATE_SQL,
    "latest_fuel_prices": LATEST_FUEL_PRICES_SQL,
    "fuel_price_gaps": FUEL_PRICE_GAPS_SQL,
    "fuel_price_restatements": FUEL_PRICE_RESTATEMENTS_SQL,
    "monthly_fuel_cost": MONTHLY_FUEL_COST_SQL,
    "cheapest_fuel_month": CHEAPEST_FUEL_MONTH_SQL,
    "min_fuel_cost_by_origin": MIN_FUEL_COST_SQL,
    "annual_fuel_cost_by_origin": ANNUAL_FUEL_COST_SQL,
    "fuel_cost_by_carrier_month": FUEL_COST_BY_CARRIER_SQL,
    "unpriced_flight_months": UNPRICED_FLIGHT_MONTHS_SQL,
    "cheapest_fuel_month_from_csv": CHEAPEST_FUEL_MONTH_FROM_CSV_SQL,
    "fuel_cost_at_known_prices": FUEL_COST_AT_KNOWN_PRICES_SQL,
    "operating_periods": OPERATING_PERIODS_SQL,
    "stream_operating_periods": OPERATING_PERIODS_SQL,
    "route_margins": ROUTE_MARGINS_SQL,
    "consolidate_leg_records": CONSOLIDATE_LEG_RECORDS_SQL,
    "passenger_bands": PASSENGER_BANDS_SQL,
    "ticket_statistics_by_flight": TICKET_STATISTICS_BY_FLIGHT_SQL,
    "statistics_by_batch": STATISTICS_BY_BATCH_SQL,
    "airport_passenger_statistics": AIRPORT_PASSENGER_STATISTICS_SQL,
    "merge_statistics_tables": MERGE_STATISTICS_TABLES_SQL,
    "network_statistics_totals": NETWORK_STATISTICS_TOTALS_SQL,
    "ticket_revenue_by_origin": TICKET_REVENUE_BY_ORIGIN_SQL,
    "unmatched_tickets": UNMATCHED_TICKETS_SQL,
    "ticket_validation_report": TICKET_VALIDATION_REPORT_SQL,
    "upsert_airport_statistics": UPSERT_AIRPORT_STATISTICS_SQL,
    "resume_statistics_after_stop": MERGE_STATISTICS_TABLES_SQL,
    "stream_parse_flight_lines": PARSE_FLIGHT_LINES_SQL,
    "stream_error_counts": ERROR_COUNTS_BY_MESSAGE_SQL,
    "stream_dedupe_flight_lines": STREAM_DEDUPE_FLIGHT_LINES_SQL,
    "stream_monthly_fuel_cost": MONTHLY_FUEL_COST_SQL,
    "stream_airport_statistics": MERGE_STATISTICS_TABLES_SQL,
}
