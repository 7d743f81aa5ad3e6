"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each constant is an independent statement of a job's result over the landed
tables, registered as views under their table names.  Tests compare the Spark
job with it.  Jobs whose result SQL cannot state simply have no entry.
Instants are converted with ``timezone('UTC', ts)`` so the statements do not
depend on the DuckDB session's zone.
"""

CALENDAR_RESOLUTION_SQL = """
WITH wanted AS (
    SELECT user_id, unnest(wanted_calendars) AS wanted_name,
           generate_subscripts(wanted_calendars, 1) - 1 AS wanted_pos
    FROM members
),
first_of_name AS (
    SELECT * FROM (SELECT DISTINCT user_id, summary, list_pos, calendar_id, zone FROM calendar_lists)
    QUALIFY row_number() OVER (PARTITION BY user_id, summary ORDER BY list_pos, calendar_id, zone) = 1
)
SELECT w.user_id, CAST(w.wanted_pos AS INTEGER) AS wanted_pos, w.wanted_name,
       f.calendar_id, f.list_pos, f.zone
FROM wanted w JOIN first_of_name f ON f.user_id = w.user_id AND f.summary = w.wanted_name
"""

SNAPSHOT_FETCH_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT user_id, resource, fetched_at, ok, payload FROM service_snapshots),
g AS (
    SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
           COALESCE(ok AND payload IS NOT NULL AND json_valid(payload)
                    AND json_type(payload) = 'ARRAY', false) AS good
    FROM r
),
u AS (
    SELECT resource, fetch_date, user_id, count(*) AS n,
           count(*) FILTER (WHERE NOT good) AS bad, bool_or(good) AS any_good
    FROM g GROUP BY ALL
)
SELECT resource, fetch_date, CAST(sum(n) AS BIGINT) AS fetches, CAST(sum(bad) AS BIGINT) AS failed,
       count(*) AS users, count(*) FILTER (WHERE NOT any_good) AS users_without_good
FROM u GROUP BY ALL
"""

FORECAST_FETCH_HEALTH_SQL = """
WITH raw AS (
    SELECT location_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS raw_rows
    FROM forecast_pulls GROUP BY ALL
),
r AS (SELECT DISTINCT location_id, fetched_at, ok, payload FROM forecast_pulls),
c AS (
    SELECT location_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date,
           CASE WHEN NOT ok THEN 'failed'
                WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                     AND json_type(payload, '$.daily.data') = 'ARRAY' THEN 'good'
                ELSE 'malformed' END AS status
    FROM r
)
SELECT c.location_id, c.fetch_date, count(*) AS pulls,
       count(*) FILTER (WHERE status = 'good') AS good,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       any_value(raw.raw_rows) - count(*) AS repeated
FROM c JOIN raw USING (location_id, fetch_date)
GROUP BY c.location_id, c.fetch_date
"""

# Rows of each user-day's latest report, fields found by header name.
_ACTIVITY_ROWS = """
latest AS (
    SELECT * FROM (SELECT DISTINCT user_id, report_date, fetched_at, row_headers, "rows" FROM activity_reports)
    QUALIFY row_number() OVER (PARTITION BY user_id, report_date ORDER BY fetched_at DESC) = 1
),
unpacked AS (
    SELECT user_id, report_date, row_headers AS h,
           unnest("rows") AS r, generate_subscripts("rows", 1) - 1 AS row_pos
    FROM latest
),
typed AS (
    SELECT user_id, report_date, CAST(row_pos AS INTEGER) AS row_pos,
           r[list_position(h, 'Activity')] AS activity,
           CASE WHEN regexp_full_match(r[list_position(h, 'Time Spent (seconds)')], '-?[0-9]+')
                THEN TRY_CAST(r[list_position(h, 'Time Spent (seconds)')] AS BIGINT) END AS seconds
    FROM unpacked
)
"""

MINUTES_SPENT_SQL = (
    "WITH"
    + _ACTIVITY_ROWS
    + """
SELECT user_id, report_date, row_pos, seconds,
       round_even(seconds / 60 * 10, 0) / 10 AS minutes
FROM typed
"""
)

WEEKLY_ACTIVITY_REPORT_SQL = (
    "WITH"
    + _ACTIVITY_ROWS
    + """,
daily AS (
    SELECT user_id, report_date, activity, COALESCE(sum(seconds), 0) AS seconds
    FROM typed WHERE activity IS NOT NULL GROUP BY ALL
),
weekly AS (
    SELECT user_id, CAST(date_trunc('week', report_date) AS DATE) AS week_start, activity,
           CAST(sum(seconds) AS BIGINT) AS seconds, CAST(count(DISTINCT report_date) AS INTEGER) AS days
    FROM daily GROUP BY ALL
)
SELECT user_id, week_start, activity, seconds, days,
       round_even(seconds / 60 * 10, 0) / 10 AS minutes,
       CAST(row_number() OVER (PARTITION BY user_id, week_start ORDER BY seconds DESC, activity) AS INTEGER) AS rank
FROM weekly
"""
)

DAILY_COMPLETION_TREND_SQL = """
WITH p AS (SELECT DISTINCT * FROM completed_pages),
c AS (
    SELECT * FROM p
    QUALIFY row_number() OVER (PARTITION BY user_id, task_id, completed_date
                               ORDER BY fetched_at DESC, content DESC, project_id DESC) = 1
),
t AS (
    SELECT c.user_id, c.task_id, c.completed_date, c.content, m.zone,
           CASE WHEN regexp_full_match(c.completed_date, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) .+')
                THEN try_strptime(c.completed_date, '%a %d %b %Y %H:%M:%S %z') END AS completed_at
    FROM c JOIN members m USING (user_id)
)
SELECT user_id, CAST(timezone(zone, completed_at) AS DATE) AS local_date,
       count(*) AS completions, count(DISTINCT task_id) AS distinct_tasks, count(DISTINCT content) AS distinct_texts
FROM t WHERE completed_at IS NOT NULL GROUP BY ALL
"""

REQUEST_LATENESS_REPORT_SQL = """
WITH runs AS (
    SELECT r.user_id, r.kind, r.as_of, count(*) AS n, min(r.requested_at) AS first_requested,
           any_value(m.zone) AS zone
    FROM digest_requests r JOIN members m USING (user_id) GROUP BY r.user_id, r.kind, r.as_of
)
SELECT kind, CAST(timezone(zone, as_of) AS DATE) AS local_date, count(*) AS runs,
       count(*) FILTER (WHERE n > 1) AS retried,
       count(*) FILTER (WHERE first_requested > as_of) AS late,
       max(CASE WHEN first_requested > as_of THEN date_diff('second', as_of, first_requested) END) AS max_lateness_seconds,
       count(DISTINCT user_id) AS users
FROM runs GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "calendar_resolution": CALENDAR_RESOLUTION_SQL,
    "snapshot_fetch_health": SNAPSHOT_FETCH_HEALTH_SQL,
    "forecast_fetch_health": FORECAST_FETCH_HEALTH_SQL,
    "minutes_spent": MINUTES_SPENT_SQL,
    "weekly_activity_report": WEEKLY_ACTIVITY_REPORT_SQL,
    "daily_completion_trend": DAILY_COMPLETION_TREND_SQL,
    "request_lateness_report": REQUEST_LATENESS_REPORT_SQL,
}


# Statements of jobs with timestamp columns, compared by the tests after
# normalising instants to UTC.
STALE_DELIVERY_REPORT_SQL = """
WITH raw AS (
    SELECT user_id, calendar_id, count(*) AS raw_rows, max(fetched_at) AS last_fetched_at
    FROM calendar_items GROUP BY ALL
),
d AS (SELECT DISTINCT * FROM calendar_items),
flagged AS (
    SELECT d.user_id, d.calendar_id, d.event_id,
           EXISTS (
               SELECT 1 FROM d AS e
               WHERE e.user_id = d.user_id AND e.calendar_id = d.calendar_id AND e.event_id = d.event_id
                 AND e.fetched_at < d.fetched_at AND e.updated > d.updated
           ) AS stale
    FROM d
)
SELECT f.user_id, f.calendar_id, count(*) AS "rows", any_value(raw.raw_rows) - count(*) AS repeated,
       count(DISTINCT f.event_id) AS events, count(*) FILTER (WHERE f.stale) AS stale,
       any_value(raw.last_fetched_at) AS last_fetched_at
FROM flagged f JOIN raw USING (user_id, calendar_id)
GROUP BY f.user_id, f.calendar_id
"""

TIMESTAMPED_SQL: dict[str, str] = {
    "stale_delivery_report": STALE_DELIVERY_REPORT_SQL,
}
