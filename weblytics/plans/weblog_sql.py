"""DuckDB SQL stating what each web-log report returns.

The tests run these over the same parquet tables (registered as views under
their table names) and compare the results with the Spark reports. DuckDB lists
are 1-based, so token i of the docs is ``t[i + 1]`` here.
"""

PARSED_LOG = """
WITH toks AS (
  SELECT file_path, line_no, line,
    CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM weblog_lines),
log AS (
  SELECT file_path, line_no, line,
    CASE WHEN len(t) >= 12 THEN t[1] END AS remote_addr,
    CASE WHEN len(t) >= 12 THEN t[2] END AS remote_user,
    CASE WHEN len(t) >= 12 AND t[4] <> '' THEN substr(t[4], 2) END AS time_local,
    CASE WHEN len(t) >= 12 THEN t[7] END AS request,
    CASE WHEN len(t) >= 12 THEN t[9] END AS status,
    CASE WHEN len(t) >= 12 THEN t[10] END AS body_bytes_sent,
    CASE WHEN len(t) >= 12 THEN t[11] END AS http_referer,
    CASE WHEN len(t) > 12 THEN t[12] || ' ' || t[13] WHEN len(t) = 12 THEN t[12] END AS http_user_agent,
    coalesce(len(t) >= 12 AND t[4] <> '' AND regexp_full_match(t[9], '[+-]?[0-9]+')
             AND TRY_CAST(t[9] AS INTEGER) < 400, false) AS valid,
    CASE WHEN len(t) < 12 THEN 'short'
         WHEN t[4] = '' THEN 'no_time'
         WHEN NOT (regexp_full_match(t[9], '[+-]?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) IS NOT NULL)
           THEN 'bad_status' END AS reason
  FROM toks),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_local, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN TRY_CAST(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) END AS event_time
  FROM log),
bucketed AS (
  SELECT *, strftime(event_time, '%Y%m%d%H') AS hour_bucket,
    CASE WHEN http_referer IS NULL THEN NULL
         WHEN length(http_referer) < 8 THEN http_referer
         ELSE (WITH x AS (SELECT replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') AS s)
               SELECT CASE WHEN strpos(s, '/') > 1 THEN split_part(s, '/', 1) ELSE s END FROM x) END
      AS referer_domain
  FROM timed),
tracked AS (SELECT path FROM site_pages WHERE tracked)
"""

ACCESS_LOG_TABLE = PARSED_LOG + """
SELECT file_path, line_no, remote_addr, remote_user, time_local, request, status,
       body_bytes_sent, http_referer, http_user_agent, valid FROM log"""

VALID_REQUESTS = PARSED_LOG + """
SELECT file_path, line_no, request, status FROM log WHERE valid"""

ALLOWLISTED_REQUESTS = PARSED_LOG + """
SELECT file_path, line_no, request FROM log WHERE valid AND request IN (SELECT path FROM tracked)"""

PAGE_VIEWS = PARSED_LOG + """
SELECT request, count(*) AS pv FROM log
WHERE valid AND request IN (SELECT path FROM tracked) GROUP BY request"""

LOG_EVENT_TIME = PARSED_LOG + """
SELECT file_path, line_no, time_local, event_time,
       strftime(event_time, '%Y.%m.%d:%H:%M:%S') AS time_label FROM timed"""

LOG_HOUR_BUCKET = PARSED_LOG + """
SELECT file_path, line_no, hour_bucket FROM bucketed"""

LOG_REFERER_DOMAIN = PARSED_LOG + """
SELECT file_path, line_no, http_referer, referer_domain FROM bucketed"""

MALFORMED_LOG_LINES = PARSED_LOG + """
SELECT file_path, line_no, line, reason FROM log WHERE reason IS NOT NULL"""

HOURLY_REQUESTS = PARSED_LOG + """
SELECT hour_bucket, count(*) AS requests FROM bucketed
WHERE valid AND hour_bucket IS NOT NULL GROUP BY hour_bucket"""

HOURLY_PAGE_VIEWS = PARSED_LOG + """
SELECT hour_bucket, request, count(*) AS pv FROM bucketed
WHERE valid AND hour_bucket IS NOT NULL AND request IN (SELECT path FROM tracked)
GROUP BY hour_bucket, request"""

REFERER_DOMAIN_VIEWS = PARSED_LOG + """
SELECT referer_domain, count(*) AS requests FROM bucketed WHERE valid GROUP BY referer_domain"""

USER_AGENT_VIEWS = PARSED_LOG + """
SELECT http_user_agent, count(*) AS requests FROM log WHERE valid GROUP BY http_user_agent"""

DISTINCT_VISITORS_PER_PAGE = PARSED_LOG + """
SELECT request, count(*) AS pv, count(DISTINCT remote_addr) AS visitors FROM log
WHERE valid AND request IN (SELECT path FROM tracked) GROUP BY request"""

TOP_CLIENTS = PARSED_LOG + """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, remote_addr) AS BIGINT) AS rank,
       remote_addr, requests
FROM (SELECT remote_addr, count(*) AS requests FROM log WHERE valid GROUP BY remote_addr)
ORDER BY requests DESC, remote_addr LIMIT 20"""

STATUS_COUNTS = PARSED_LOG + """
SELECT status, count(*) AS lines FROM log WHERE status IS NOT NULL GROUP BY status"""

VISIT_SESSION_JOB = PARSED_LOG + """,
ordered AS (
  SELECT *, row_number() OVER w AS place,
    coalesce(event_time > lag(event_time) OVER w + INTERVAL 30 MINUTES, true) AS starts
  FROM bucketed WHERE valid AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY remote_addr ORDER BY event_time, file_path, line_no)),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY remote_addr ORDER BY place) AS visit FROM ordered)
SELECT remote_addr, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS requests,
       arg_min(request, place) AS entry_request, arg_max(request, place) AS exit_request,
       arg_min(referer_domain, place) AS referer_domain
FROM numbered GROUP BY remote_addr, visit"""

# Links between neighbouring hits of a client: the graph that page importance is computed from.
PAGE_LINKS = PARSED_LOG + """,
moves AS (
  SELECT request AS target, lag(request) OVER (
    PARTITION BY remote_addr ORDER BY event_time, file_path, line_no) AS source
  FROM timed WHERE valid AND event_time IS NOT NULL AND request IN (SELECT path FROM site_pages))
SELECT source, target, count(*) AS n FROM moves WHERE source <> target GROUP BY ALL"""
