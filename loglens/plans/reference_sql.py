"""Reference SQL for the jobs whose result SQL can state exactly.

Each constant is a complete DuckDB query over the tables registered as
views under their own names (``access_requests``, ``scanner_addresses``,
``monitor_agents``, ``audited_endpoints``, ``report_runs``, ``log_lines``).
The test suite runs them with DuckDB and compares with the Spark jobs.
"""

# Logged text -> wall-clock timestamp: first 19 characters as
# yyyy-MM-dd HH:mm[:ss], 'T' or space, NULL unless a real calendar time.
WALL_CLOCK_EXPR = (
    "CASE WHEN regexp_full_match(substr(timestamp, 1, 19), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2})?') "
    "THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 5) || "
    "CASE WHEN length(substr(timestamp, 1, 19)) = 19 THEN substr(timestamp, 17, 3) ELSE ':00' END, "
    "'%Y-%m-%d %H:%M:%S') END"
)

REQUEST_COLS = (
    "remote_ip, host, path, params, method, protocol, status, request_time, bytes_sent, "
    "user_agent, email"
)

TYPED_REQUESTS_CTE = f"""
typed AS (
  SELECT file_hour, {WALL_CLOCK_EXPR} AS timestamp, {REQUEST_COLS}
  FROM access_requests
)"""

NOISE_FREE_CTE = TYPED_REQUESTS_CTE + """,
noise_free AS (
  SELECT * FROM typed
  WHERE remote_ip IS NOT NULL AND user_agent IS NOT NULL
    AND remote_ip NOT IN (SELECT address FROM scanner_addresses)
    AND user_agent NOT IN (SELECT user_agent FROM monitor_agents)
)"""

CLEAN_REQUESTS_CTE = NOISE_FREE_CTE + """,
clean AS (
  SELECT * FROM noise_free
  WHERE host IS NOT NULL AND contains(host, '.') AND timestamp IS NOT NULL
)"""

TYPED_REQUESTS_SQL = "WITH" + TYPED_REQUESTS_CTE + " SELECT * FROM typed"

EXCLUDE_NOISE_SQL = "WITH" + NOISE_FREE_CTE + " SELECT * FROM noise_free"

EXCLUDE_NOISE_AND_JUNK_HOSTS_SQL = "WITH" + NOISE_FREE_CTE + """
SELECT * FROM noise_free WHERE host IS NOT NULL AND contains(host, '.')"""

HOURLY_HOST_COUNTS_SQL = "WITH" + CLEAN_REQUESTS_CTE + """
SELECT CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour, host,
       count(*) AS count
FROM clean GROUP BY ALL"""

DAILY_HOST_COUNTS_SQL = "WITH" + CLEAN_REQUESTS_CTE + """
SELECT CAST(timestamp AS DATE) AS date, host, count(*) AS request_count
FROM clean GROUP BY ALL"""

ENDPOINT_AUDIT_ALL_SQL = "WITH" + TYPED_REQUESTS_CTE + f"""
SELECT e.report_name, t.file_hour, t.timestamp, {', '.join('t.' + c.strip() for c in REQUEST_COLS.split(','))}
FROM typed t JOIN audited_endpoints e ON t.host = e.host AND t.path = e.path"""

DUPLICATE_REQUEST_ROWS_SQL = """
SELECT file_hour, timestamp, remote_ip, host, path, params, method, protocol, status,
       request_time, bytes_sent, user_agent, email, count(*) AS copies
FROM access_requests GROUP BY ALL HAVING count(*) >= 2"""

FILE_HOUR_TIME_QUALITY_SQL = "WITH" + TYPED_REQUESTS_CTE + """,
f AS (SELECT *, strptime(file_hour, '%Y%m%d%H') AS fstart FROM typed)
SELECT file_hour, count(*) AS rows,
       count(*) FILTER (WHERE timestamp IS NULL) AS no_time,
       count(*) FILTER (WHERE timestamp < fstart) AS late,
       count(*) FILTER (WHERE timestamp >= fstart + INTERVAL 1 HOUR) AS ahead,
       max(CASE WHEN timestamp < fstart THEN epoch(fstart) - epoch(timestamp) END)::BIGINT
         AS max_late_seconds
FROM f GROUP BY file_hour"""

UNPARSEABLE_TIMESTAMP_VALUES_SQL = f"""
SELECT timestamp, count(*) AS count, min(file_hour) AS first_file_hour,
       max(file_hour) AS last_file_hour
FROM access_requests WHERE ({WALL_CLOCK_EXPR}) IS NULL GROUP BY timestamp"""

HOST_NAME_VARIANTS_SQL = """
WITH h AS (
  SELECT host, count(*) AS count,
         regexp_replace(regexp_replace(lower(host), '\\.$', ''), ':[0-9]+$', '') AS canonical
  FROM access_requests WHERE host IS NOT NULL GROUP BY host
)
SELECT canonical, host, count FROM h
WHERE canonical IN (SELECT canonical FROM h GROUP BY canonical HAVING count(*) >= 2)"""

LOGIN_PATH_NEAR_MISSES_SQL = """
SELECT e.report_name, r.path, count(*) AS count
FROM access_requests r JOIN audited_endpoints e ON r.host = e.host
WHERE r.path IS NOT NULL AND r.path <> e.path
  AND regexp_replace(split_part(lower(r.path), '?', 1), '/+$', '')
    = regexp_replace(split_part(lower(e.path), '?', 1), '/+$', '')
GROUP BY ALL"""

NOISE_TRAFFIC_SUMMARY_SQL = "WITH" + TYPED_REQUESTS_CTE + """,
f AS (
  SELECT CAST(timestamp AS DATE) AS date,
         remote_ip IN (SELECT address FROM scanner_addresses) IS TRUE AS sc,
         user_agent IN (SELECT user_agent FROM monitor_agents) IS TRUE AS mo,
         remote_ip IS NULL AS ni, user_agent IS NULL AS na
  FROM typed
)
SELECT date, count(*) AS rows, count(*) FILTER (WHERE sc) AS scanner,
       count(*) FILTER (WHERE mo) AS monitor, count(*) FILTER (WHERE ni) AS no_ip,
       count(*) FILTER (WHERE na) AS no_agent,
       count(*) FILTER (WHERE NOT (sc OR mo OR ni OR na)) AS kept
FROM f GROUP BY date"""

JUNK_HOST_REQUESTS_SQL = """
SELECT host, count(*) AS requests, count(DISTINCT remote_ip) AS clients
FROM access_requests WHERE host IS NULL OR NOT contains(host, '.') GROUP BY host"""

SCANNER_ACTIVITY_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT t.remote_ip AS address, CAST(t.timestamp AS DATE) AS date, count(*) AS requests,
       count(DISTINCT t.host) AS hosts, count(*) FILTER (WHERE t.status = 404) AS not_found,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM audited_endpoints e
                                      WHERE e.host = t.host AND e.path = t.path)) AS login_hits
FROM typed t WHERE t.remote_ip IN (SELECT address FROM scanner_addresses)
GROUP BY ALL"""

MONITOR_CHECK_OUTCOMES_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT host, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour,
       count(*) AS checks,
       count(*) FILTER (WHERE status IS NULL OR status < 200 OR status > 399) AS failures
FROM typed WHERE user_agent IN (SELECT user_agent FROM monitor_agents) AND timestamp IS NOT NULL
GROUP BY ALL"""

IP_REQUESTS_PREVIEW_SQL_TEMPLATE = "WITH" + NOISE_FREE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY timestamp NULLS FIRST, remote_ip NULLS FIRST,
         host NULLS FIRST, path NULLS FIRST, params NULLS FIRST, method NULLS FIRST,
         protocol NULLS FIRST, status NULLS FIRST, request_time NULLS FIRST,
         bytes_sent NULLS FIRST, user_agent NULLS FIRST, email NULLS FIRST,
         file_hour NULLS FIRST) AS INTEGER) AS rank, *
FROM noise_free WHERE remote_ip = '{ip}'
ORDER BY rank LIMIT 20"""

IP_REQUESTS_PREVIEW_SQL = IP_REQUESTS_PREVIEW_SQL_TEMPLATE.replace(
    "'{ip}'",
    "(SELECT remote_ip FROM noise_free GROUP BY remote_ip ORDER BY count(*) DESC, remote_ip LIMIT 1)",
)

CLEAN_WITH_DATE_CTE = CLEAN_REQUESTS_CTE + """,
cd AS (SELECT *, CAST(timestamp AS DATE) AS date FROM clean)"""

USER_EMAIL_EXPR = "nullif(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '')"

NOT_FOUND_PATHS_PER_HOST_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
p AS (SELECT host, path, count(*) AS count, count(DISTINCT remote_ip) AS clients
      FROM clean WHERE status = 404 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY count DESC, path ASC NULLS LAST)
        AS rank FROM p)
SELECT host, CAST(rank AS INTEGER) AS rank, path, count, clients FROM r WHERE rank <= 20"""

SLOWEST_REQUESTS_PER_HOST_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
r AS (SELECT date, host, timestamp, remote_ip, path, request_time,
        row_number() OVER (PARTITION BY date, host ORDER BY request_time DESC,
          timestamp ASC NULLS FIRST, remote_ip ASC NULLS FIRST, path ASC NULLS FIRST) AS rank
      FROM cd WHERE request_time IS NOT NULL)
SELECT date, host, CAST(rank AS INTEGER) AS rank, timestamp, remote_ip, path, request_time
FROM r WHERE rank <= 10"""

LARGEST_RESPONSES_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
r AS (SELECT date, bytes_sent, timestamp, host, path, remote_ip,
        row_number() OVER (PARTITION BY date ORDER BY bytes_sent DESC, timestamp ASC NULLS FIRST,
          host ASC NULLS FIRST, path ASC NULLS FIRST, remote_ip ASC NULLS FIRST) AS rank
      FROM cd WHERE bytes_sent IS NOT NULL)
SELECT date, CAST(rank AS INTEGER) AS rank, bytes_sent, timestamp, host, path, remote_ip
FROM r WHERE rank <= 10"""

USER_AGENT_MIX_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
a AS (SELECT date, user_agent, count(*) AS requests FROM cd GROUP BY ALL)
SELECT date, user_agent, requests, requests / sum(requests) OVER (PARTITION BY date) AS share
FROM a"""

PEAK_MINUTE_PER_HOST_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
m AS (SELECT date, host, date_trunc('minute', timestamp) AS minute, count(*) AS peak_count
      FROM cd GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date, host ORDER BY peak_count DESC, minute) AS rn
      FROM m)
SELECT date, host, minute, peak_count FROM r WHERE rn = 1"""

HEAVY_HITTER_CLIENTS_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
c AS (SELECT date, remote_ip, count(*) AS est_count FROM cd GROUP BY ALL),
t AS (SELECT date, count(*) AS day_total FROM cd GROUP BY ALL)
SELECT c.date, c.remote_ip, c.est_count, t.day_total FROM c JOIN t USING (date)
WHERE c.est_count >= 0.01 * t.day_total"""

CLIENT_SESSIONS_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
s AS (SELECT remote_ip, timestamp, host,
        CASE WHEN lag(timestamp) OVER w IS NULL
               OR epoch(timestamp) - epoch(lag(timestamp) OVER w) > 1800 THEN 1 ELSE 0 END AS st
      FROM clean WINDOW w AS (PARTITION BY remote_ip ORDER BY timestamp)),
g AS (SELECT *, sum(st) OVER (PARTITION BY remote_ip ORDER BY timestamp, st DESC
        ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT remote_ip, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS requests, count(DISTINCT host) AS hosts
FROM g GROUP BY remote_ip, sid"""

CLIENT_FIRST_LAST_SEEN_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """
SELECT remote_ip, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(*) AS requests,
       count(DISTINCT date) AS active_days
FROM cd GROUP BY remote_ip"""

NEW_CLIENTS_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
f AS (SELECT remote_ip, min(date) AS first FROM cd GROUP BY remote_ip)
SELECT date, count(DISTINCT remote_ip) AS clients,
       count(DISTINCT CASE WHEN date = first THEN remote_ip END) AS new_clients
FROM cd JOIN f USING (remote_ip) GROUP BY date"""

_DENSE_HOURS_CTE = CLEAN_REQUESTS_CTE + """,
h AS (SELECT host, date_trunc('hour', timestamp) AS hour_start, count(*) AS count,
             count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
      FROM clean GROUP BY ALL),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start FROM h),
dense AS (SELECT g.host, hours.hour_start, coalesce(h.count, 0) AS count,
                 coalesce(h.errors, 0) AS errors
          FROM (SELECT DISTINCT host FROM h) g CROSS JOIN hours
          LEFT JOIN h ON h.host = g.host AND h.hour_start = hours.hour_start)"""

HOURLY_COUNTS_DENSE_SQL = "WITH" + _DENSE_HOURS_CTE + """
SELECT host, hour_start, count FROM dense"""

ROLLING_24H_HOST_COUNTS_SQL = "WITH" + _DENSE_HOURS_CTE + """
SELECT host, hour_start, count,
       CAST(sum(count) OVER (PARTITION BY host ORDER BY hour_start
         ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS BIGINT) AS last_24h
FROM dense"""

ERROR_SPIKE_HOURS_SQL = "WITH" + _DENSE_HOURS_CTE + """,
b AS (SELECT host, hour_start, errors,
        avg(errors) OVER (PARTITION BY host ORDER BY hour_start
          ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS baseline
      FROM dense)
SELECT host, hour_start, errors, baseline FROM b
WHERE errors >= 10 AND (baseline IS NULL OR errors > 3 * baseline)"""

DAY_OVER_DAY_HOST_CHANGE_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
d AS (SELECT host, date, count(*) AS count FROM cd GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE)
           AS date FROM d),
dense AS (SELECT g.host, days.date, coalesce(d.count, 0) AS count
          FROM (SELECT DISTINCT host FROM d) g CROSS JOIN days
          LEFT JOIN d ON d.host = g.host AND d.date = days.date)
SELECT host, date, count, lag(count) OVER w AS prev_count, count - lag(count) OVER w AS change
FROM dense WINDOW w AS (PARTITION BY host ORDER BY date)"""

FAILED_LOGIN_BURSTS_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT e.report_name, t.remote_ip,
       date_trunc('hour', t.timestamp)
         + to_minutes(CAST(minute(t.timestamp) // 10 * 10 AS BIGINT)) AS window_start,
       count(*) AS failures
FROM typed t JOIN audited_endpoints e ON t.host = e.host AND t.path = e.path
WHERE t.status IN (401, 403) AND t.timestamp IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5"""

LOGIN_AUDIT_DAILY_SUMMARY_SQL = "WITH" + TYPED_REQUESTS_CTE + f"""
SELECT e.report_name, CAST(t.timestamp AS DATE) AS date, count(*) AS requests,
       count(DISTINCT t.remote_ip) AS clients,
       count(DISTINCT {USER_EMAIL_EXPR.replace('email', 't.email')}) AS users,
       count(*) FILTER (WHERE t.status IN (401, 403)) AS refused
FROM typed t JOIN audited_endpoints e ON t.host = e.host AND t.path = e.path
GROUP BY ALL"""

USER_ACTIVITY_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + f""",
u AS (SELECT *, {USER_EMAIL_EXPR} AS user_email FROM cd)
SELECT user_email, date, count(*) AS requests, count(DISTINCT host) AS hosts,
       count(DISTINCT remote_ip) AS clients
FROM u WHERE user_email IS NOT NULL GROUP BY ALL"""


def _octet_sql(i: int) -> str:
    part = f"split_part(remote_ip, '.', {i})"
    stripped = f"ltrim({part}, '0')"
    return (f"CASE WHEN length({stripped}) <= 3 "
            f"THEN coalesce(TRY_CAST(nullif({stripped}, '') AS INTEGER), 0) END")


IPV4_SUBNET_DAILY_COUNTS_SQL = "WITH" + CLEAN_WITH_DATE_CTE + f""",
o AS (SELECT *, {_octet_sql(1)} AS a, {_octet_sql(2)} AS b, {_octet_sql(3)} AS c,
             {_octet_sql(4)} AS d
      FROM cd WHERE regexp_full_match(remote_ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+'))
SELECT a || '.' || b || '.' || c || '.0/24' AS subnet, date, count(*) AS requests,
       count(DISTINCT remote_ip) AS clients
FROM o WHERE a <= 255 AND b <= 255 AND c <= 255 AND d <= 255 GROUP BY ALL"""

HOST_STATUS_DAILY_COUNTS_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """
SELECT date, host, status, count(*) AS count FROM cd GROUP BY ALL"""

HOST_ERROR_RATE_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """
SELECT date, host, count(*) AS requests, count(status) AS with_status,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       CASE WHEN count(status) > 0
            THEN (count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(status) END
         AS error_rate
FROM cd GROUP BY ALL"""

TOP_HOSTS_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
h AS (SELECT date, host, count(*) AS request_count FROM cd GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY request_count DESC, host) AS rank
      FROM h)
SELECT date, CAST(rank AS INTEGER) AS rank, host, request_count FROM r WHERE rank <= 10"""

TOP_CLIENTS_PER_HOST_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
h AS (SELECT date, host, remote_ip, count(*) AS request_count FROM cd GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY date, host
        ORDER BY request_count DESC, remote_ip) AS rank FROM h)
SELECT date, host, CAST(rank AS INTEGER) AS rank, remote_ip, request_count FROM r
WHERE rank <= 10"""

TOP_PATHS_PER_HOST_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
h AS (SELECT host, path, count(*) AS request_count FROM clean GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY host
        ORDER BY request_count DESC, path ASC NULLS LAST) AS rank FROM h)
SELECT host, CAST(rank AS INTEGER) AS rank, path, request_count FROM r WHERE rank <= 20"""

CLIENT_DAILY_COUNTS_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """
SELECT remote_ip, date, count(*) AS request_count, count(DISTINCT host) AS host_count,
       CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent
FROM cd GROUP BY ALL"""

DISTINCT_CLIENTS_PER_HOST_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + f"""
SELECT date, host, count(*) AS requests, count(DISTINCT remote_ip) AS clients,
       count(DISTINCT {USER_EMAIL_EXPR}) AS users
FROM cd GROUP BY ALL"""

HOST_TRAFFIC_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """
SELECT date, host, count(*) AS requests, CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent,
       CAST(sum(request_time) AS BIGINT) AS request_time, avg(request_time) AS avg_request_time
FROM cd GROUP BY ALL"""

REQUEST_TIME_PERCENTILES_HOST_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
g AS (SELECT DISTINCT date, host FROM cd),
r AS (SELECT date, host, request_time,
        row_number() OVER (PARTITION BY date, host ORDER BY request_time) AS rn,
        count(*) OVER (PARTITION BY date, host) AS n
      FROM cd WHERE request_time IS NOT NULL)
SELECT g.date, g.host, coalesce(max(r.n), 0) AS n,
       min(r.request_time) FILTER (WHERE r.rn = (50 * r.n + 99) // 100) AS p50,
       min(r.request_time) FILTER (WHERE r.rn = (95 * r.n + 99) // 100) AS p95,
       min(r.request_time) FILTER (WHERE r.rn = (99 * r.n + 99) // 100) AS p99
FROM g LEFT JOIN r ON r.date = g.date AND r.host = g.host GROUP BY g.date, g.host"""

METHOD_PROTOCOL_MIX_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
m AS (SELECT host, method, protocol, count(*) AS count FROM clean GROUP BY ALL)
SELECT host, method, protocol, count, count / sum(count) OVER (PARTITION BY host) AS share
FROM m"""

REPORT_RUN_STATUS_SQL = """
SELECT report, range_start, range_end, argument, count(*) AS runs,
       arg_max(run_id, (started_at, run_id)) AS last_run_id,
       arg_max(status, (started_at, run_id)) AS last_status,
       bool_or(status = 'succeeded') AS succeeded
FROM report_runs GROUP BY report, range_start, range_end, argument"""

READABLE_KEYS_CTE = """
keys AS (
  SELECT DISTINCT substr(file_name, 1, 10) AS hour_key FROM log_lines
  WHERE regexp_full_match(file_name, '[0-9]{10}\\.nginx\\.access\\.csv')
    AND try_strptime(substr(file_name, 1, 10), '%Y%m%d%H') IS NOT NULL
)"""

MISSING_LOG_HOURS_SQL = "WITH" + READABLE_KEYS_CTE + """,
hours AS (
  SELECT strftime(unnest(generate_series(strptime(min(hour_key), '%Y%m%d%H'),
                                         strptime(max(hour_key), '%Y%m%d%H'),
                                         INTERVAL 1 HOUR)), '%Y%m%d%H') AS hour_key
  FROM keys
)
SELECT hour_key FROM hours WHERE hour_key NOT IN (SELECT hour_key FROM keys)"""

LOGIN_AUDIT_CATCH_UP_SQL = "WITH" + READABLE_KEYS_CTE + """,
wanted AS (
  SELECT e.report_name, d.day || '00' AS range_start, d.day || '23' AS range_end
  FROM (SELECT DISTINCT substr(hour_key, 1, 8) AS day FROM keys) d
  CROSS JOIN (SELECT DISTINCT report_name FROM audited_endpoints) e
)
SELECT * FROM wanted w WHERE NOT EXISTS (
  SELECT 1 FROM report_runs r
  WHERE r.report = 'login_audit' AND r.status = 'succeeded' AND r.argument = w.report_name
    AND r.range_start = w.range_start AND r.range_end = w.range_end)"""

STATUS_CLASS_HOURLY_SQL = "WITH" + CLEAN_REQUESTS_CTE + """
SELECT CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour, host,
       count(*) AS requests,
       count(*) FILTER (WHERE status >= 200 AND status < 300) AS s2xx,
       count(*) FILTER (WHERE status >= 300 AND status < 400) AS s3xx,
       count(*) FILTER (WHERE status >= 400 AND status < 500) AS s4xx,
       count(*) FILTER (WHERE status >= 500 AND status < 600) AS s5xx,
       count(*) FILTER (WHERE status IS NULL OR status < 200 OR status >= 600) AS other
FROM clean GROUP BY ALL"""

SLOW_PATHS_PER_HOST_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
g AS (SELECT host, path, count(*) AS requests FROM clean GROUP BY ALL),
r AS (SELECT host, path, request_time,
        row_number() OVER (PARTITION BY host, path ORDER BY request_time) AS rn,
        count(*) OVER (PARTITION BY host, path) AS n
      FROM clean WHERE request_time IS NOT NULL)
SELECT g.host, g.path, g.requests, coalesce(max(r.n), 0) AS n,
       min(r.request_time) FILTER (WHERE r.rn = (95 * r.n + 99) // 100) AS p95
FROM g LEFT JOIN r ON r.host IS NOT DISTINCT FROM g.host AND r.path IS NOT DISTINCT FROM g.path
GROUP BY g.host, g.path, g.requests"""

HOST_AVAILABILITY_DAILY_SQL = "WITH" + TYPED_REQUESTS_CTE + """,
m AS (SELECT host, CAST(timestamp AS DATE) AS date, count(*) AS checks,
        count(*) FILTER (WHERE status IS NULL OR status < 200 OR status > 399) AS failures
      FROM typed WHERE user_agent IN (SELECT user_agent FROM monitor_agents)
        AND timestamp IS NOT NULL GROUP BY ALL)
SELECT host, date, checks, failures, 1 - failures / checks AS availability FROM m"""

GATEWAY_USER_FANOUT_DAILY_SQL = "WITH" + CLEAN_WITH_DATE_CTE + f""",
u AS (SELECT *, {USER_EMAIL_EXPR} AS user_email FROM cd)
SELECT remote_ip, date, count(*) AS requests, count(user_email) AS signed_in_requests,
       count(DISTINCT user_email) AS users
FROM u GROUP BY ALL"""

READABLE_LINES_CTE = """
rl AS (
  SELECT substr(file_name, 1, 10) AS file_hour, line_id, file_name, line FROM log_lines
  WHERE regexp_full_match(file_name, '[0-9]{10}\\.nginx\\.access\\.csv')
    AND try_strptime(substr(file_name, 1, 10), '%Y%m%d%H') IS NOT NULL
)"""

SCAN_HOUR_RANGE_SQL = "WITH" + READABLE_LINES_CTE + " SELECT line_id, file_name, line FROM rl"

SCAN_SKIP_MISSING_HOURS_SQL = "WITH" + READABLE_KEYS_CTE + " SELECT hour_key FROM keys"

STRIP_TIMEZONE_SQL = """
SELECT file_hour, substr(timestamp, 1, 19) AS timestamp, remote_ip, host, path, params, method,
       protocol, status, request_time, bytes_sent, user_agent, email
FROM access_requests"""

DERIVE_HOUR_AND_DATE_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT *, CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour FROM typed"""

COUNT_INPUT_SQL = "WITH" + CLEAN_REQUESTS_CTE + """
SELECT CAST(timestamp AS DATE) AS date, CAST(hour(timestamp) AS INTEGER) AS hour, host FROM clean"""

EXCLUDE_SCANNER_IP_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT * FROM typed WHERE remote_ip IS NOT NULL
  AND remote_ip NOT IN (SELECT address FROM scanner_addresses)"""

EXCLUDE_MONITOR_AGENT_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT * FROM typed WHERE user_agent IS NOT NULL
  AND user_agent NOT IN (SELECT user_agent FROM monitor_agents)"""

REQUIRE_HOST_SQL = "WITH" + TYPED_REQUESTS_CTE + " SELECT * FROM typed WHERE host IS NOT NULL"

REQUIRE_DOTTED_HOST_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT * FROM typed WHERE host IS NOT NULL AND contains(host, '.')"""

REQUIRE_VALID_TIMESTAMP_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT * FROM typed WHERE timestamp IS NOT NULL"""

FILTER_HOST_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT * FROM typed
WHERE host = (SELECT host FROM audited_endpoints ORDER BY report_name LIMIT 1)"""

FILTER_IP_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT * FROM typed WHERE remote_ip = (
  SELECT remote_ip FROM typed WHERE remote_ip IS NOT NULL GROUP BY remote_ip
  ORDER BY count(*) DESC, remote_ip LIMIT 1)"""

FILTER_ENDPOINT_SQL = "WITH" + TYPED_REQUESTS_CTE + """
SELECT t.* FROM typed t JOIN (SELECT host, path FROM audited_endpoints ORDER BY report_name LIMIT 1) e
  ON t.host = e.host AND t.path = e.path"""

def _noise_list_use(name: str, table: str, entry: str, value: str) -> str:
    fold = lambda x: f"lower(trim({x}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"
    return f"""
SELECT '{name}' AS list, l.{entry} AS entry, l.tool,
  (SELECT count(*) FROM access_requests r WHERE r.{value} = l.{entry}) AS matched,
  (SELECT count(*) FROM access_requests r WHERE {fold('r.' + value)} = {fold('l.' + entry)}
     AND NOT EXISTS (SELECT 1 FROM {table} x WHERE x.{entry} = r.{value})) AS missed,
  (SELECT max(file_hour) FROM access_requests r WHERE r.{value} = l.{entry}
     OR ({fold('r.' + value)} = {fold('l.' + entry)}
         AND NOT EXISTS (SELECT 1 FROM {table} x WHERE x.{entry} = r.{value}))) AS last_file_hour
FROM {table} l"""


NOISE_LIST_CHECK_SQL = (_noise_list_use("scanner", "scanner_addresses", "address", "remote_ip")
                        + "\nUNION ALL" + _noise_list_use("monitor", "monitor_agents", "user_agent", "user_agent"))

QUERY_PARAMETER_USAGE_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
numbered AS (SELECT row_number() OVER () AS id, host, remote_ip, params FROM clean WHERE params IS NOT NULL),
pieces AS (SELECT id, host, remote_ip, unnest(string_split(params, '&')) AS piece FROM numbered),
named AS (
  SELECT id, host, remote_ip, split_part(piece, '=', 1) AS name,
    CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END AS value
  FROM pieces WHERE piece <> ''
)
SELECT host, name, count(DISTINCT id) AS requests, count(DISTINCT value) AS distinct_values,
  count(DISTINCT remote_ip) AS clients, max(length(value)) AS max_length
FROM named GROUP BY host, name"""

SITE_INVENTORY_SQL = "WITH" + TYPED_REQUESTS_CTE + """,
rows_of_sites AS (
  SELECT *, regexp_replace(regexp_replace(lower(host), '[.]$', ''), ':[0-9]+$', '') AS site,
    remote_ip IS NULL OR user_agent IS NULL OR remote_ip IN (SELECT address FROM scanner_addresses WHERE address IS NOT NULL)
      OR user_agent IN (SELECT user_agent FROM monitor_agents WHERE user_agent IS NOT NULL) AS is_noise
  FROM typed WHERE timestamp IS NOT NULL AND contains(host, '.')
)
SELECT site, count(DISTINCT host) AS spellings, count(*) FILTER (NOT is_noise) AS visits,
  count(*) FILTER (is_noise) AS noise, count(DISTINCT remote_ip) FILTER (NOT is_noise) AS clients,
  min(timestamp) FILTER (NOT is_noise) AS first_visit, max(timestamp) FILTER (NOT is_noise) AS last_visit,
  CASE WHEN count(*) FILTER (NOT is_noise) > 0 THEN greatest(0, date_diff('day',
    CAST(max(timestamp) FILTER (NOT is_noise) AS DATE),
    (SELECT CAST(strptime(substr(max(file_hour), 1, 8), '%Y%m%d') AS DATE) FROM access_requests))) END AS idle_days
FROM rows_of_sites GROUP BY site"""

REISSUE_DAILY_COUNTS_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
dated AS (SELECT CAST(timestamp AS DATE) AS date, strftime(timestamp, '%Y%m%d') AS day, host, file_hour FROM clean)
SELECT date, host, count(*) FILTER (substr(file_hour, 1, 8) = day) AS published, count(*) AS final,
  count(*) - count(*) FILTER (substr(file_hour, 1, 8) = day) AS missing, max(file_hour) AS settled_file_hour
FROM dated WHERE day IN (SELECT substr(file_hour, 1, 8) FROM access_requests WHERE file_hour IS NOT NULL)
GROUP BY date, day, host HAVING count(*) > count(*) FILTER (substr(file_hour, 1, 8) = day)"""


VISITOR_RETURN_COHORTS_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
days AS (SELECT DISTINCT remote_ip, date FROM cd),
firsts AS (SELECT remote_ip, min(date) AS first_date FROM days GROUP BY remote_ip),
sizes AS (SELECT first_date, count(*) AS cohort_size FROM firsts GROUP BY first_date)
SELECT first_date, CAST(date - first_date AS INTEGER) AS days_after, any_value(cohort_size) AS cohort_size,
  count(*) AS returned, count(*) / any_value(cohort_size) AS share
FROM days JOIN firsts USING (remote_ip) JOIN sizes USING (first_date) GROUP BY first_date, date"""

SITE_AUDIENCE_OVERLAP_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
v AS (SELECT DISTINCT remote_ip, regexp_replace(regexp_replace(lower(host), '[.]$', ''), ':[0-9]+$', '') AS site FROM clean),
sizes AS (SELECT site, count(*) AS clients FROM v GROUP BY site),
pairs AS (SELECT a.site AS site_a, b.site AS site_b, count(*) AS shared
          FROM v a JOIN v b ON a.remote_ip = b.remote_ip AND a.site < b.site GROUP BY ALL)
SELECT site_a, site_b, a.clients AS clients_a, b.clients AS clients_b, shared,
  shared / (a.clients + b.clients - shared) AS overlap
FROM pairs JOIN sizes a ON a.site = site_a JOIN sizes b ON b.site = site_b"""

PAGE_TRANSITIONS_PER_HOST_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
steps AS (
  SELECT host, remote_ip, path, timestamp, lag(path) OVER w AS before, lag(timestamp) OVER w AS before_at,
    lead(timestamp) OVER w AS after_at
  FROM clean WHERE path IS NOT NULL WINDOW w AS (PARTITION BY host, remote_ip ORDER BY timestamp, path)),
moves AS (
  SELECT host, remote_ip, CASE WHEN timestamp <= before_at + INTERVAL 1800 SECOND THEN before END AS from_path, path AS to_path FROM steps
  UNION ALL
  SELECT host, remote_ip, path, NULL FROM steps WHERE after_at IS NULL OR after_at > timestamp + INTERVAL 1800 SECOND)
SELECT host, from_path, to_path, count(*) AS transitions, count(DISTINCT remote_ip) AS clients FROM moves GROUP BY ALL"""

OUTAGE_IMPACT_REPORT_SQL = "WITH" + CLEAN_REQUESTS_CTE + """,
checks AS (
  SELECT host, timestamp, status IS NULL OR status < 200 OR status > 399 AS failed FROM typed
  WHERE timestamp IS NOT NULL AND contains(host, '.') AND user_agent IN (SELECT user_agent FROM monitor_agents)),
numbered AS (
  SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY host ORDER BY timestamp, failed DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passed FROM checks),
down AS (SELECT host, passed, min(timestamp) AS outage_start, count(*) AS failed_checks FROM numbered WHERE failed GROUP BY host, passed),
outages AS (
  SELECT d.host, outage_start, failed_checks,
    (SELECT min(n.timestamp) FROM numbered n WHERE n.host = d.host AND NOT n.failed AND n.passed = d.passed + 1) AS recovered_at
  FROM down d)
SELECT o.host, outage_start, recovered_at, failed_checks, count(c.remote_ip) AS requests,
  count(c.remote_ip) FILTER (c.status BETWEEN 500 AND 599) AS server_errors, count(DISTINCT c.remote_ip) AS clients
FROM outages o LEFT JOIN clean c ON c.host = o.host AND c.timestamp >= outage_start
  AND (recovered_at IS NULL OR c.timestamp < recovered_at)
GROUP BY o.host, outage_start, recovered_at, failed_checks"""

LOGIN_AUDIT_USERS_SQL = "WITH" + TYPED_REQUESTS_CTE + f""",
u AS (SELECT *, {USER_EMAIL_EXPR} AS person FROM typed),
logins AS (
  SELECT row_number() OVER () AS id, e.report_name, u.timestamp, u.remote_ip, u.status, u.person
  FROM u JOIN audited_endpoints e ON u.host = e.host AND u.path = e.path),
found AS (
  SELECT l.id, count(DISTINCT f.person) AS candidates, min((f.timestamp, f.person)) FILTER (f.person IS NOT NULL) AS earliest
  FROM logins l JOIN u f ON f.remote_ip = l.remote_ip AND f.timestamp BETWEEN l.timestamp AND l.timestamp + INTERVAL 1800 SECOND
  GROUP BY l.id)
SELECT report_name, timestamp, remote_ip, status, coalesce(person, earliest[2]) AS user_email,
  CASE WHEN person IS NOT NULL THEN 'own' WHEN earliest IS NOT NULL THEN 'later' END AS source,
  coalesce(candidates, CAST(person IS NOT NULL AS BIGINT)) AS candidates
FROM logins LEFT JOIN found USING (id)"""

TRAFFIC_SUMMARY_REPORT_SQL = "WITH" + CLEAN_WITH_DATE_CTE + f"""
SELECT date, host, count(*) AS requests, count(DISTINCT remote_ip) AS clients, count(DISTINCT {USER_EMAIL_EXPR}) AS users,
  CAST(sum(bytes_sent) AS BIGINT) AS bytes_sent
FROM cd GROUP BY CUBE (date, host)"""

EXPIRE_OLD_REQUESTS_SQL = "WITH" + CLEAN_WITH_DATE_CTE + """,
kept AS (SELECT strftime(strptime(substr(max(file_hour), 1, 8), '%Y%m%d') - INTERVAL 6 DAY, '%Y%m%d') AS first_day FROM access_requests)
SELECT date, host, count(*) FILTER (substr(file_hour, 1, 8) < first_day) AS archived,
  count(*) FILTER (substr(file_hour, 1, 8) >= first_day) AS live, count(*) AS request_count
FROM cd, kept GROUP BY date, host"""
