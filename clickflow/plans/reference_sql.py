"""Reference SQL (DuckDB dialect) stating what jobs return, over views named after the
tables. Tests run each query here and the Spark job over the same tables and compare.

Jobs whose results hold free values (session ids), estimates or stream-dependent
timing have no entry. Shared steps are written once as CTE text and composed below.
"""

from __future__ import annotations

# --- clickstream ---------------------------------------------------------------------------

# Timed events with floored epoch seconds, numbered in key scan order.
_CLICK_SCAN = """
timed AS (
  SELECT *, CAST(floor(epoch_us(eventTime) / 1000000) AS BIGINT) AS s
  FROM click_events WHERE eventTime IS NOT NULL
), scanned AS (
  SELECT *,
    lag(s) OVER w AS prev_s, lag(eventTime) OVER w AS prev_t, lead(eventTime) OVER w AS next_t,
    lag(product) OVER w AS prev_product,
    row_number() OVER w AS rn
  FROM timed
  WINDOW w AS (PARTITION BY userId, category ORDER BY eventTime, product NULLS FIRST, eventType NULLS FIRST)
)"""

# Gap sessions: a start after a gap over 300 s; end = next session's start or own last event.
_GAP_SESSIONS = _CLICK_SCAN + """,
flagged AS (
  SELECT *, CASE WHEN prev_s IS NULL OR s - prev_s > 300 THEN 1 ELSE 0 END AS is_start FROM scanned
), numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY userId, category ORDER BY rn ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
), sessions AS (
  SELECT userId, category, sid, min(eventTime) AS st, max(eventTime) AS lt, count(*) AS n,
         count(DISTINCT product) AS products
  FROM numbered GROUP BY ALL
), bounded AS (
  SELECT *, coalesce(lead(st) OVER (PARTITION BY userId, category ORDER BY sid), lt) AS en,
         CAST(floor(epoch_us(coalesce(lead(st) OVER (PARTITION BY userId, category ORDER BY sid), lt)) / 1000000)
              - floor(epoch_us(st) / 1000000) AS BIGINT) AS dur
  FROM sessions
), events AS (
  SELECT n.*, b.st, b.en, b.lt, b.dur
  FROM numbered n JOIN bounded b
    ON n.userId IS NOT DISTINCT FROM b.userId AND n.category IS NOT DISTINCT FROM b.category AND n.sid = b.sid
)"""

# Gap sessions without the session id, whose value is free: every event with its
# session's start and end (next session's start, or the last session's own last event).
GAP_SESSION_BOUNDS_SQL = "WITH " + _GAP_SESSIONS + """
SELECT category, product, userId, eventTime, eventType, st AS sessionStartTime, en AS sessionEndTime
FROM events"""

# The same with every session ending at its own last event.
GAP_SESSION_BOUNDS_LAST_EVENT_SQL = "WITH " + _GAP_SESSIONS + """
SELECT category, product, userId, eventTime, eventType, st AS sessionStartTime, lt AS sessionEndTime
FROM events"""

EVENT_GAPS_SQL = "WITH " + _CLICK_SCAN + """
SELECT category, product, userId, eventTime, eventType, prev_t AS prevTime, next_t AS nextTime,
       s - prev_s AS gapSeconds
FROM scanned"""

DISTINCT_DURATIONS_SQL = "WITH " + _GAP_SESSIONS + """
SELECT DISTINCT category, userId, dur AS sessionDuration FROM events"""

AVG_SESSION_DURATION_SQL = "WITH " + _GAP_SESSIONS + """
SELECT category, avg(dur) AS avgDuration
FROM (SELECT DISTINCT category, userId, dur FROM events) GROUP BY category"""

AVG_SESSION_DURATION_BY_SESSION_SQL = "WITH " + _GAP_SESSIONS + """
SELECT category, avg(dur) AS avgDuration FROM bounded GROUP BY category"""

USER_TIME_IN_CATEGORY_SQL = "WITH " + _GAP_SESSIONS + """
SELECT category, userId, CAST(sum(dur) AS BIGINT) AS totalSeconds,
       CASE WHEN sum(dur) < 60 THEN '<1' WHEN sum(dur) BETWEEN 60 AND 300 THEN '1 to 5' ELSE '>5' END AS bucket
FROM (SELECT DISTINCT category, userId, dur FROM events) GROUP BY category, userId"""

SESSION_SUMMARY_SQL = "WITH " + _GAP_SESSIONS + """
SELECT userId, category, st AS sessionStart, lt AS lastEvent, en AS sessionEnd, n AS events,
       products, dur AS durationSeconds
FROM bounded"""

SESSIONS_PER_DAY_SQL = "WITH " + _GAP_SESSIONS + """
SELECT category, CAST(st AS DATE) AS day, count(*) AS sessions, count(DISTINCT userId) AS users,
       CAST(sum(n) AS BIGINT) AS events
FROM bounded GROUP BY ALL"""

SINGLE_EVENT_SESSION_SHARE_SQL = "WITH " + _GAP_SESSIONS + """
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE n = 1) AS single,
       (count(*) FILTER (WHERE n = 1)) / count(*) AS share
FROM bounded GROUP BY category"""

# Product runs: a new run at a key's first event, after a NULL product, or where two
# non-NULL products differ.
_PRODUCT_RUNS = _CLICK_SCAN + """,
run_flags AS (
  SELECT *, CASE WHEN rn = 1 OR prev_product IS NULL OR (product IS NOT NULL AND product <> prev_product)
                 THEN 1 ELSE 0 END AS is_new
  FROM scanned
), run_rows AS (
  SELECT *, sum(is_new) OVER (PARTITION BY userId, category ORDER BY rn ROWS UNBOUNDED PRECEDING) AS runIndex
  FROM run_flags
), runs AS (
  SELECT userId, category, runIndex, product, min(eventTime) AS runStart, max(next_t) AS runEnd,
         CAST(floor(epoch_us(max(next_t)) / 1000000) - floor(epoch_us(min(eventTime)) / 1000000) AS BIGINT)
           AS durationSeconds
  FROM run_rows GROUP BY ALL
), dwell AS (
  SELECT category, product, CAST(sum(durationSeconds) AS BIGINT) AS totalSeconds, count(*) AS runs
  FROM runs GROUP BY ALL
)"""

PRODUCT_RUNS_SQL = "WITH " + _PRODUCT_RUNS + """
SELECT userId, category, runIndex, product, runStart, runEnd, durationSeconds FROM runs"""

PRODUCT_DWELL_TIME_SQL = "WITH " + _PRODUCT_RUNS + """
SELECT category, product, totalSeconds, runs FROM dwell"""

PRODUCT_RANK_ALL_SQL = "WITH " + _PRODUCT_RUNS + """
SELECT category, product, totalSeconds,
       CAST(rank() OVER (PARTITION BY category ORDER BY totalSeconds ASC NULLS FIRST) AS INTEGER) AS rank
FROM dwell"""

LEAST_TIME_PRODUCTS_SQL = "SELECT * FROM (" + PRODUCT_RANK_ALL_SQL + ") WHERE rank <= 9"

TOP_PRODUCTS_SQL = "WITH " + _PRODUCT_RUNS + """
SELECT * FROM (
  SELECT category, product, totalSeconds,
         CAST(rank() OVER (PARTITION BY category ORDER BY totalSeconds DESC NULLS LAST) AS INTEGER) AS rank
  FROM dwell) WHERE rank <= 10"""

PRODUCT_TRANSITIONS_SQL = "WITH " + _PRODUCT_RUNS + """,
heads AS (SELECT userId, category, runIndex, product FROM run_rows WHERE is_new = 1)
SELECT a.category, a.product AS fromProduct, b.product AS toProduct, count(*) AS transitions,
       count(DISTINCT a.userId) AS users
FROM heads a JOIN heads b
  ON a.userId IS NOT DISTINCT FROM b.userId AND a.category IS NOT DISTINCT FROM b.category
 AND b.runIndex = a.runIndex + 1
GROUP BY ALL"""

EARLIEST_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY eventTime, category NULLS FIRST, userId NULLS FIRST,
                                product NULLS FIRST, eventType NULLS FIRST) AS INTEGER) AS pos,
       category, product, userId, eventTime, eventType
FROM click_events WHERE eventTime IS NOT NULL
ORDER BY eventTime, category NULLS FIRST, userId NULLS FIRST, product NULLS FIRST, eventType NULLS FIRST
LIMIT 20"""

HOURLY_ACTIVE_USERS_SQL = """
SELECT category, time_bucket(INTERVAL 1 HOUR, eventTime) AS hour_start,
       count(DISTINCT userId) AS users, count(*) AS events
FROM click_events WHERE eventTime IS NOT NULL GROUP BY ALL"""

CLICKSTREAM_QUALITY_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_events)) AS repeats,
       count(*) FILTER (WHERE category IS NULL) AS null_category,
       count(*) FILTER (WHERE product IS NULL) AS null_product,
       count(*) FILTER (WHERE userId IS NULL) AS null_userId,
       count(*) FILTER (WHERE eventTime IS NULL) AS null_eventTime,
       count(*) FILTER (WHERE eventType IS NULL) AS null_eventType
FROM click_events"""

STREAMING_GAP_SESSIONS_SQL = """
WITH e AS (
  SELECT userId, category, eventTime FROM click_events
  WHERE eventTime IS NOT NULL AND userId IS NOT NULL AND category IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(eventTime) OVER w IS NULL
                   OR eventTime - lag(eventTime) OVER w > INTERVAL 300 SECOND THEN 1 ELSE 0 END AS st
  FROM e WINDOW w AS (PARTITION BY userId, category ORDER BY eventTime)
), s AS (
  SELECT *, sum(st) OVER (PARTITION BY userId, category ORDER BY eventTime ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT userId, category, min(eventTime) AS sessionStart, max(eventTime) + INTERVAL 300 SECOND AS sessionEnd,
       count(*) AS events
FROM s GROUP BY userId, category, sid"""

# --- activity topic ------------------------------------------------------------------------

# Message text (invalid UTF-8 bytes become U+FFFD), trimmed, then typed field by field.
_DECODED = """
msg AS (
  SELECT topic, "partition", "offset", "timestamp",
         coalesce(try(decode(value)),
                  replace(regexp_replace(CAST(value AS VARCHAR), '\\\\x[89A-Fa-f][0-9A-Fa-f]', '�', 'g'),
                          '\\x22', '"')) AS text
  FROM activity_messages
), trimmed AS (
  SELECT *, trim(text, ' ' || chr(9) || chr(10) || chr(13)) AS s0 FROM msg
), shaped AS (
  SELECT *, CASE WHEN s0 LIKE '%,' THEN left(s0, length(s0) - 1) ELSE s0 END AS t FROM trimmed
), valid_json AS (
  SELECT *, CASE WHEN t LIKE '{%' AND json_valid(t) THEN t ELSE 'null' END AS j FROM shaped
), objects AS (
  SELECT *, json_type(j) = 'OBJECT' AS is_obj FROM valid_json
), safe AS (
  SELECT *, CASE WHEN is_obj THEN j ELSE '{}' END AS o FROM objects
), typed AS (
  SELECT *,
    json_type(o, '$.ip') AS jt_ip,
    json_type(o, '$.type') AS jt_type,
    json_type(o, '$.unix_time') AS jt_ut,
    json_type(o, '$.category_id') AS jt_cat
  FROM safe
), checked AS (
  SELECT *, is_obj
    AND (jt_ip IS NULL OR jt_ip IN ('VARCHAR', 'NULL'))
    AND (jt_type IS NULL OR jt_type IN ('VARCHAR', 'NULL'))
    AND (jt_ut IS NULL OR jt_ut = 'NULL' OR (jt_ut IN ('BIGINT', 'UBIGINT')
         AND TRY_CAST(json_extract_string(o, '$.unix_time') AS BIGINT) IS NOT NULL))
    AND (jt_cat IS NULL OR jt_cat = 'NULL' OR (jt_cat IN ('BIGINT', 'UBIGINT')
         AND TRY_CAST(json_extract_string(o, '$.category_id') AS BIGINT) IS NOT NULL)) AS is_record
  FROM typed
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", text, is_record,
    CASE WHEN is_record THEN json_extract_string(o, '$.ip') END AS ip,
    CASE WHEN is_record THEN json_extract_string(o, '$.type') END AS type,
    CASE WHEN is_record THEN TRY_CAST(json_extract_string(o, '$.unix_time') AS BIGINT) END AS unix_time,
    CASE WHEN is_record THEN TRY_CAST(json_extract_string(o, '$.category_id') AS BIGINT) END AS category_id
  FROM checked
), status AS (
  SELECT *, is_record AND ip IS NOT NULL AND type IS NOT NULL AND unix_time IS NOT NULL
            AND category_id IS NOT NULL AS complete
  FROM decoded
)"""

# Event-time groups of the detector topic: (ip, one-minute window of unix_time).
_EVENT_GROUPS = _DECODED + """,
windowed AS (
  SELECT *, to_timestamp(unix_time - ((unix_time % 60) + 60) % 60) AS window_start
  FROM status WHERE topic = 'web-activity' AND unix_time IS NOT NULL
), groups AS (
  SELECT ip, window_start, count(*) AS rows, count(ip) AS events,
         count(*) FILTER (WHERE type = 'click') AS clicks, count(*) FILTER (WHERE type = 'view') AS views,
         count(DISTINCT category_id) AS categories
  FROM windowed GROUP BY ip, window_start
), judged AS (
  SELECT *, CASE WHEN categories > 5 THEN 'Frequent category switch'
                 WHEN events > 1000 THEN 'Enormous event rate'
                 WHEN clicks / greatest(views, 1) > 3 THEN 'Suspiciuos view/clicks ratio' END AS problem
  FROM groups
), now_s AS (
  SELECT CAST(floor(epoch_us(max("timestamp")) / 1000000) AS BIGINT) AS now FROM activity_messages
), alerts AS (
  SELECT ip, problem, now AS ts,
         CAST('0x' || substr(md5(coalesce(ip, '') || '#' || CAST(CAST(epoch(window_start) AS BIGINT) AS VARCHAR)),
                             1, 15) AS BIGINT) AS id,
         window_start
  FROM judged, now_s WHERE problem IS NOT NULL
)"""

# Arrival-time groups: strict records, one-minute windows of the arrival time.
_ARRIVAL_GROUPS = _DECODED + """,
arrived AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start
  FROM status WHERE topic = 'web-activity' AND complete
), agroups AS (
  SELECT ip, window_start, count(*) AS rows, count(ip) AS events,
         count(*) FILTER (WHERE type = 'click') AS clicks, count(*) FILTER (WHERE type = 'view') AS views,
         count(DISTINCT category_id) AS categories
  FROM arrived GROUP BY ip, window_start
), ajudged AS (
  SELECT *, CASE WHEN categories > 5 THEN 'Frequent category switch'
                 WHEN events > 1000 THEN 'Enormous event rate'
                 WHEN clicks // greatest(views, 1) > 3 THEN 'Suspiciuos view/clicks ratio' END AS problem
  FROM agroups
), now_ms AS (
  SELECT CAST(floor(epoch_us(max("timestamp")) / 1000) AS BIGINT) AS now FROM activity_messages
), aalerts AS (
  SELECT ip, problem, now AS ts,
         CAST('0x' || substr(md5(coalesce(ip, '') || '#' || CAST(CAST(epoch(window_start) AS BIGINT) AS VARCHAR)),
                             1, 15) AS BIGINT) AS id,
         window_start
  FROM ajudged, now_ms WHERE problem IS NOT NULL
)"""

ACTIVITY_DECODE_LENIENT_SQL = "WITH " + _DECODED + """
SELECT topic, "partition", "offset", ip, type, unix_time, category_id FROM status"""

ACTIVITY_DECODE_STRICT_SQL = "WITH " + _DECODED + """
SELECT topic, "partition", "offset", ip, type, unix_time, category_id FROM status WHERE complete"""

ACTIVITY_QUALITY_SQL = "WITH " + _DECODED + """,
per_topic AS (
  SELECT topic, count(*) AS messages, count(*) FILTER (WHERE complete) AS complete,
         count(*) FILTER (WHERE is_record AND NOT complete) AS incomplete,
         count(*) FILTER (WHERE NOT is_record) AS junk,
         count(*) FILTER (WHERE complete AND unix_time >= 100000000000) AS ms_epoch
  FROM status GROUP BY topic
), repeats AS (
  SELECT topic, count(*) - count(DISTINCT value) AS repeated FROM activity_messages GROUP BY topic
)
SELECT p.topic, messages, complete, incomplete, junk, ms_epoch, repeated
FROM per_topic p JOIN repeats r ON p.topic = r.topic"""

ACTIVITY_MINUTE_SUMMARY_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, window_start, events, clicks, views, categories, problem FROM judged"""

BOT_ALERTS_EVENT_TIME_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, problem, ts, id, window_start FROM alerts"""

BOT_ALERTS_LEGACY_ID_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, problem, ts,
       CASE WHEN regexp_full_match(replace(ip, '.', ''), '[0-9]+')
            THEN TRY_CAST(replace(ip, '.', '') AS BIGINT) + ts END AS id,
       window_start
FROM alerts"""

ARRIVAL_MINUTE_SUMMARY_SQL = "WITH " + _ARRIVAL_GROUPS + """
SELECT ip, window_start, events, clicks, views, categories, problem FROM ajudged"""

BOT_ALERTS_ARRIVAL_TIME_SQL = "WITH " + _ARRIVAL_GROUPS + """
SELECT ip, problem, ts, id, window_start FROM aalerts"""

BOT_ALERTS_ARRIVAL_TIME_STREAM_SQL = "WITH " + _ARRIVAL_GROUPS + """
SELECT ip, problem, ts, id, window_start FROM aalerts
WHERE window_start + INTERVAL 1 MINUTE <= (SELECT max("timestamp") FROM activity_messages)"""

EVENT_LISTS_PER_WINDOW_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, window_start,
       list({'unix_time': unix_time, 'type': type, 'category_id': category_id}
            ORDER BY unix_time NULLS FIRST, type NULLS FIRST, category_id NULLS FIRST) AS events
FROM windowed GROUP BY ip, window_start"""

ALERTS_PER_IP_DAY_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, CAST(window_start AS DATE) AS day, problem, count(*) AS windows FROM alerts GROUP BY ALL"""

TOP_ALERTED_IPS_SQL = "WITH " + _EVENT_GROUPS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank, ip, count(*) AS windows,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM alerts WHERE ip IS NOT NULL GROUP BY ip ORDER BY windows DESC, ip LIMIT 20"""

ALERTED_TRAFFIC_SHARE_SQL = "WITH " + _EVENT_GROUPS + """
SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start, CAST(sum(rows) AS BIGINT) AS events,
       CAST(coalesce(sum(rows) FILTER (WHERE problem IS NOT NULL), 0) AS BIGINT) AS flagged_events,
       coalesce(sum(rows) FILTER (WHERE problem IS NOT NULL), 0) / sum(rows) AS share
FROM judged GROUP BY ALL"""

IP_MINUTE_EVENT_HISTOGRAM_SQL = "WITH " + _EVENT_GROUPS + """,
b AS (SELECT rows AS n, CAST(floor(log2(rows)) AS INTEGER) AS bucket FROM groups)
SELECT bucket, CAST(pow(2, bucket) AS BIGINT) AS lower, count(*) AS groups, CAST(sum(n) AS BIGINT) AS events,
       max(n) AS max_events
FROM b GROUP BY bucket"""

ALERTS_PER_HOUR_SQL = "WITH " + _EVENT_GROUPS + """
SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start, problem, count(*) AS alerts,
       count(DISTINCT coalesce(ip, chr(0) || 'null')) AS ips
FROM alerts GROUP BY ALL"""

RATIO_RULE_DISAGREEMENTS_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, window_start, clicks, views FROM groups
WHERE clicks / greatest(views, 1) > 3 AND clicks // greatest(views, 1) <= 3"""

IP_DAILY_PROFILE_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, CAST(window_start AS DATE) AS day, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS minutes,
       max(rows) AS peak, count(*) FILTER (WHERE problem IS NOT NULL) AS flagged
FROM judged GROUP BY ALL"""

CLICK_VIEW_RATIO_BY_CATEGORY_SQL = "WITH " + _DECODED + """
SELECT category_id, CAST(to_timestamp(unix_time) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE type = 'click') AS clicks, count(*) FILTER (WHERE type = 'view') AS views,
       (count(*) FILTER (WHERE type = 'click')) / greatest(count(*) FILTER (WHERE type = 'view'), 1) AS ratio
FROM status
WHERE topic = 'web-activity' AND unix_time IS NOT NULL AND unix_time < 100000000000
GROUP BY ALL"""

LATE_ARRIVAL_COUNTS_SQL = "WITH " + _DECODED + """,
w AS (
  SELECT *, unix_time - ((unix_time % 60) + 60) % 60 AS ws FROM status
  WHERE topic = 'web-activity' AND complete AND unix_time < 100000000000
)
SELECT to_timestamp(ws) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE epoch_us("timestamp") > (ws + 60 + 60) * 1000000) AS late,
       max(CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) - unix_time) AS max_delay_s
FROM w GROUP BY ws"""

CATEGORY_MINUTE_TRAFFIC_STREAM_SQL = "WITH " + _DECODED + """
SELECT category_id, to_timestamp(unix_time - ((unix_time % 60) + 60) % 60) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE type = 'click') AS clicks, count(*) FILTER (WHERE type = 'view') AS views,
       count(DISTINCT ip) AS ips
FROM status
WHERE topic = 'web-activity' AND unix_time IS NOT NULL AND category_id IS NOT NULL AND unix_time < 100000000000
GROUP BY ALL"""

PROBE_RECORDS_PER_INTERVAL_SQL = "WITH " + _DECODED + """
SELECT time_bucket(INTERVAL 5 SECOND, "timestamp") AS interval_start, count(*) AS messages,
       count(*) FILTER (WHERE complete) AS records
FROM status WHERE topic = 'probe-activity' GROUP BY ALL"""

ACTIVITY_INGEST_SQL = "WITH " + _DECODED + """
SELECT topic, "partition", "offset", ip, type, unix_time, category_id,
       CASE WHEN unix_time <= 253402300799 THEN to_timestamp(unix_time) END AS event_time
FROM status WHERE topic = 'web-activity' AND complete"""

ALERT_STORE_NORMALIZED_SQL = """
SELECT id, ip, problem, CASE WHEN ts >= 100000000000 THEN ts // 1000 ELSE ts END AS ts_s, window_start,
       ts >= 100000000000 AS ms
FROM alert_store"""

ALERT_UPSERT_SQL = "WITH " + _EVENT_GROUPS + """
SELECT ip, problem, ts, id, window_start FROM alert_store WHERE id NOT IN (SELECT id FROM alerts)
UNION ALL
SELECT ip, problem, ts, id, window_start FROM alerts"""

ALERT_UPSERT_CHANGES_SQL = "WITH " + _EVENT_GROUPS + """
SELECT a.id, a.ip, a.problem, a.window_start,
       CASE WHEN s.id IS NULL THEN 'new'
            WHEN a.ip IS NOT DISTINCT FROM s.ip AND a.problem IS NOT DISTINCT FROM s.problem
             AND a.window_start IS NOT DISTINCT FROM s.window_start THEN 'unchanged'
            ELSE 'changed' END AS change,
       s.problem AS stored_problem
FROM alerts a LEFT JOIN alert_store s ON a.id = s.id"""

ALERT_INCIDENTS_SQL = "WITH " + _EVENT_GROUPS + """,
every AS (
  SELECT id, ip, problem, window_start FROM alerts
  UNION ALL
  SELECT id, ip, problem, window_start FROM alert_store WHERE id NOT IN (SELECT id FROM alerts)
), opened AS (
  SELECT *, CASE WHEN window_start - lag(window_start) OVER w <= INTERVAL 60 SECOND THEN 0 ELSE 1 END AS opens
  FROM every WHERE ip IS NOT NULL AND window_start IS NOT NULL WINDOW w AS (PARTITION BY ip ORDER BY window_start, id)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY window_start, id ROWS UNBOUNDED PRECEDING) AS incident FROM opened
)
SELECT ip, min(window_start) AS incident_start, max(window_start) + INTERVAL 60 SECOND AS incident_end, count(*) AS alerts,
       coalesce(list_sort(list(DISTINCT problem) FILTER (WHERE problem IS NOT NULL)), []) AS problems
FROM numbered GROUP BY ip, incident"""

ACTIVITY_WITHOUT_BOTS_SQL = "WITH " + _EVENT_GROUPS + """
SELECT "partition", "offset", ip, type, unix_time, category_id FROM windowed s
WHERE complete AND NOT EXISTS (
  SELECT 1 FROM judged j WHERE j.problem IS NOT NULL AND j.ip = s.ip AND j.window_start = s.window_start)"""

TOPIC_DELIVERY_AUDIT_SQL = "WITH " + _DECODED + """
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE complete) AS records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing, max("timestamp") AS last_arrival
FROM status GROUP BY topic, "partition\""""

# Only the repaired records; how their messages are spelled is free.
REPAIRED_RECORDS_SQL = "WITH " + _DECODED + """,
rejected AS (
  SELECT "partition", "offset", t,
         CASE WHEN t LIKE '"%' AND json_valid(t) THEN json_extract_string(t, '$') ELSE text END AS inner_text
  FROM (SELECT m.*, s.complete FROM shaped m JOIN status s USING (topic, "partition", "offset")) WHERE topic = 'web-activity' AND NOT complete
), bare AS (
  SELECT *, trim(inner_text, ' ' || chr(9) || chr(10) || chr(13)) AS i0 FROM rejected
), objects2 AS (
  SELECT *, CASE WHEN i0 LIKE '%,' THEN left(i0, length(i0) - 1) ELSE i0 END AS i1 FROM bare
), fields AS (
  SELECT "partition", "offset", CASE WHEN i1 LIKE '{%' AND json_valid(i1) THEN i1 ELSE '{}' END AS o FROM objects2
), repaired AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(o, '$.ip') = 'VARCHAR' THEN json_extract_string(o, '$.ip') END AS ip,
    CASE WHEN json_type(o, '$.type') = 'VARCHAR' THEN json_extract_string(o, '$.type') END AS type,
    CASE WHEN json_type(o, '$.unix_time') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
          AND regexp_full_match(json_extract_string(o, '$.unix_time'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(o, '$.unix_time') AS BIGINT) END AS unix_time,
    CASE WHEN json_type(o, '$.category_id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
          AND regexp_full_match(json_extract_string(o, '$.category_id'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(o, '$.category_id') AS BIGINT) END AS category_id
  FROM fields
)
SELECT * FROM repaired WHERE ip IS NOT NULL AND type IS NOT NULL AND unix_time IS NOT NULL AND category_id IS NOT NULL"""

PRODUCT_CONVERSION_SQL = "WITH " + _GAP_SESSIONS + """,
per_session AS (
  SELECT category, userId, sid, product, min(eventTime) FILTER (WHERE eventType = 'open details') AS viewed,
         max(eventTime) FILTER (WHERE eventType = 'add to cart') AS bought
  FROM numbered WHERE product IS NOT NULL GROUP BY ALL
)
SELECT category, product, count(*) AS viewed, count(*) FILTER (WHERE bought >= viewed) AS converted,
       count(*) FILTER (WHERE bought >= viewed) / count(*) AS rate
FROM per_session WHERE viewed IS NOT NULL GROUP BY category, product"""

USER_RETENTION_SQL = """
WITH days AS (
  SELECT DISTINCT userId, CAST(eventTime AS DATE) AS day FROM click_events WHERE userId IS NOT NULL AND eventTime IS NOT NULL
), cohorts AS (
  SELECT userId, min(day) AS cohort FROM days GROUP BY userId
), sizes AS (
  SELECT cohort, count(*) AS cohortUsers FROM cohorts GROUP BY cohort
)
SELECT c.cohort, CAST(d.day - c.cohort AS INTEGER) AS daysAfter, count(*) AS users, any_value(s.cohortUsers) AS cohortUsers,
       count(*) / any_value(s.cohortUsers) AS share
FROM days d JOIN cohorts c USING (userId) JOIN sizes s ON s.cohort = c.cohort GROUP BY c.cohort, d.day"""

CLICKSTREAM_CSV_EXPORT_SQL = """
SELECT category, product, userId, date_trunc('second', eventTime) AS eventTime, eventType FROM click_events"""

ACTIVITY_PRIOR_ALERTS_SQL = "WITH " + _DECODED + """,
records AS (
  SELECT *, CAST(unix_time AS HUGEINT) * CASE WHEN unix_time >= 100000000000 THEN 1000 ELSE 1000000 END AS at
  FROM status WHERE topic = 'web-activity' AND complete
)
SELECT r."partition", r."offset", r.ip, r.type, r.unix_time, r.category_id,
       a.best.id AS alert_id, a.best.problem AS alert_problem, a.best.window_start AS alert_window_start
FROM records r LEFT JOIN (
  SELECT r."partition", r."offset", max({'window_start': s.window_start, 'id': s.id, 'problem': s.problem}) AS best
  FROM records r JOIN alert_store s ON s.ip = r.ip AND epoch_us(s.window_start) + 60000000 <= r.at GROUP BY ALL
) a ON a."partition" = r."partition" AND a."offset" = r."offset"
"""

FEED_LINES_TO_TOPIC_SQL = """
SELECT file, line_no, CAST(NULL AS BLOB) AS key, encode(value) AS value FROM feed_lines"""

REFERENCE_SQL: dict[str, str] = {
    "event_gaps": EVENT_GAPS_SQL,
    "distinct_durations": DISTINCT_DURATIONS_SQL,
    "avg_session_duration": AVG_SESSION_DURATION_SQL,
    "avg_session_duration_by_session": AVG_SESSION_DURATION_BY_SESSION_SQL,
    "user_time_in_category": USER_TIME_IN_CATEGORY_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "sessions_per_day": SESSIONS_PER_DAY_SQL,
    "single_event_session_share": SINGLE_EVENT_SESSION_SHARE_SQL,
    "product_runs": PRODUCT_RUNS_SQL,
    "product_dwell_time": PRODUCT_DWELL_TIME_SQL,
    "product_rank_all": PRODUCT_RANK_ALL_SQL,
    "least_time_products": LEAST_TIME_PRODUCTS_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "product_transitions": PRODUCT_TRANSITIONS_SQL,
    "earliest_events": EARLIEST_EVENTS_SQL,
    "hourly_active_users": HOURLY_ACTIVE_USERS_SQL,
    "clickstream_quality": CLICKSTREAM_QUALITY_SQL,
    "streaming_gap_sessions": STREAMING_GAP_SESSIONS_SQL,
    "activity_decode_lenient": ACTIVITY_DECODE_LENIENT_SQL,
    "activity_decode_strict": ACTIVITY_DECODE_STRICT_SQL,
    "activity_quality": ACTIVITY_QUALITY_SQL,
    "activity_minute_summary": ACTIVITY_MINUTE_SUMMARY_SQL,
    "bot_alerts_event_time": BOT_ALERTS_EVENT_TIME_SQL,
    "bot_alerts_legacy_id": BOT_ALERTS_LEGACY_ID_SQL,
    "arrival_minute_summary": ARRIVAL_MINUTE_SUMMARY_SQL,
    "bot_alerts_arrival_time": BOT_ALERTS_ARRIVAL_TIME_SQL,
    "bot_alerts_arrival_time_stream": BOT_ALERTS_ARRIVAL_TIME_STREAM_SQL,
    "alert_stream_restart": BOT_ALERTS_ARRIVAL_TIME_STREAM_SQL,
    "event_lists_per_window": EVENT_LISTS_PER_WINDOW_SQL,
    "alerts_per_ip_day": ALERTS_PER_IP_DAY_SQL,
    "top_alerted_ips": TOP_ALERTED_IPS_SQL,
    "alerted_traffic_share": ALERTED_TRAFFIC_SHARE_SQL,
    "ip_minute_event_histogram": IP_MINUTE_EVENT_HISTOGRAM_SQL,
    "alerts_per_hour": ALERTS_PER_HOUR_SQL,
    "ratio_rule_disagreements": RATIO_RULE_DISAGREEMENTS_SQL,
    "ip_daily_profile": IP_DAILY_PROFILE_SQL,
    "click_view_ratio_by_category": CLICK_VIEW_RATIO_BY_CATEGORY_SQL,
    "late_arrival_counts": LATE_ARRIVAL_COUNTS_SQL,
    "category_minute_traffic_stream": CATEGORY_MINUTE_TRAFFIC_STREAM_SQL,
    "probe_records_per_interval": PROBE_RECORDS_PER_INTERVAL_SQL,
    "activity_ingest": ACTIVITY_INGEST_SQL,
    "alert_store_normalized": ALERT_STORE_NORMALIZED_SQL,
    "alert_upsert": ALERT_UPSERT_SQL,
    "alert_upsert_changes": ALERT_UPSERT_CHANGES_SQL,
    "feed_lines_to_topic": FEED_LINES_TO_TOPIC_SQL,
    "alert_incidents": ALERT_INCIDENTS_SQL,
    "activity_without_bots": ACTIVITY_WITHOUT_BOTS_SQL,
    "topic_delivery_audit": TOPIC_DELIVERY_AUDIT_SQL,
    "product_conversion": PRODUCT_CONVERSION_SQL,
    "user_retention": USER_RETENTION_SQL,
    "clickstream_csv_export": CLICKSTREAM_CSV_EXPORT_SQL,
    "activity_prior_alerts": ACTIVITY_PRIOR_ALERTS_SQL,
}
