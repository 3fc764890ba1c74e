"""DuckDB SQL for the traffic results over the ``flow_log`` view, written for clarity, not speed."""

_RECORDS_CTES = """
split AS (SELECT *, string_split(line, chr(9)) AS f FROM flow_log),
numbered AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END
               FOR x IN f] AS n
    FROM split),
parsed AS (
    SELECT line_id, log_file, make_timestamp(epoch_us(delivered_at)) AS delivered_at, line,
           CASE WHEN regexp_full_match(f[1], '[0-9]{13}') THEN n[1] END AS millis,
           epoch_ms(millis) AS event_time, CAST(event_time AS DATE) AS day,
           f[2] AS phone, f[3] AS device, f[4] AS station, f[5] AS host, f[6] AS category,
           translate(f[5], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
           n[7] AS up_packets, n[8] AS down_packets, n[9] AS up, n[10] AS down,
           CAST(up AS HUGEINT) + down AS bytes, nullif(f[11], '') AS status,
           CASE WHEN line <> '' AND rtrim(line, chr(9)) = '' THEN []
                ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS fields
    FROM numbered),
valid AS (SELECT * FROM parsed WHERE bytes IS NOT NULL),
timed AS (SELECT * FROM valid WHERE millis IS NOT NULL)
"""

_TRAFFIC_SUMS = """
CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
CAST(sum(bytes) AS BIGINT) AS total
"""

_DAILY_CTES = f"{_RECORDS_CTES}, daily AS (SELECT phone, day, {_TRAFFIC_SUMS} FROM timed GROUP BY ALL)"

LOG_LINES = "SELECT line FROM flow_log"

LINE_FIELDS = f"WITH {_RECORDS_CTES} SELECT line_id, fields FROM parsed"

PARSED_MEASURES = f"WITH {_RECORDS_CTES} SELECT line_id, up, down FROM parsed"

BILLED_FIELDS = f"WITH {_RECORDS_CTES} SELECT line_id, phone, up, down FROM valid"

LINE_SIZES = (
    f"WITH {_RECORDS_CTES} SELECT line_id, CAST(bytes AS BIGINT) AS total FROM valid"
)

PHONE_TOTALS = f"WITH {_RECORDS_CTES} SELECT phone, {_TRAFFIC_SUMS} FROM valid GROUP BY phone ORDER BY phone"

PHONE_SUMS = f"SELECT phone, up, down FROM ({PHONE_TOTALS})"

TOTAL_LINES = (
    f"SELECT concat_ws(chr(9), phone, up, down, total) AS line FROM ({PHONE_TOTALS})"
)

PHONE_TOTALS_WITH_LINES = f"""
WITH {_RECORDS_CTES} SELECT phone, {_TRAFFIC_SUMS}, count(*) AS n_lines FROM valid GROUP BY phone
"""

DISTINCT_LINE_TOTALS = f"""
WITH {_RECORDS_CTES}
SELECT phone, count(*) AS n_records, {_TRAFFIC_SUMS}
FROM (SELECT DISTINCT line, phone, up, down, bytes FROM valid)
GROUP BY phone
"""

MALFORMED_LINES = f"""
WITH {_RECORDS_CTES}
SELECT line_id, log_file,
       CASE WHEN len(fields) < 10 THEN 'too_few_fields'
            WHEN up IS NULL THEN 'bad_up' ELSE 'bad_down' END AS reason,
       CAST(len(fields) AS INT) AS n_fields, line
FROM parsed WHERE bytes IS NULL
"""

TYPED_RECORDS = f"""
WITH {_RECORDS_CTES}
SELECT line_id, event_time, day, phone, device, station, host, category,
       up_packets, down_packets, up, down, status
FROM valid
"""

DAILY_TOTALS = f"""
WITH {_RECORDS_CTES}
SELECT phone, day, {_TRAFFIC_SUMS}, count(*) AS n_lines, max(delivered_at) AS last_delivered_at
FROM timed GROUP BY phone, day
"""

FILE_AUDIT = f"""
WITH {_RECORDS_CTES},
marked AS (
    SELECT *, bytes IS NOT NULL
              AND row_number() OVER (PARTITION BY line ORDER BY delivered_at, line_id) > 1 AS resent
    FROM parsed)
SELECT log_file, count(*) AS n_lines,
       count(*) FILTER (bytes IS NULL) AS n_malformed,
       count(*) FILTER (bytes IS NOT NULL AND millis IS NULL) AS n_untimed,
       count(bytes) FILTER (delivered_at > event_time + INTERVAL 25 HOUR) AS n_late,
       count(*) FILTER (resent) AS n_resent,
       CAST(coalesce(sum(bytes) FILTER (resent), 0) AS BIGINT) AS resent_bytes
FROM marked GROUP BY log_file
"""

TOP_PHONES_BY_TRAFFIC = f"""
WITH {_DAILY_CTES}
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total DESC, phone) AS INT) AS place,
       phone, total, total / nullif(sum(total) OVER (PARTITION BY day), 0) AS share
FROM daily QUALIFY place <= 10
"""

SITE_ROLLUP = f"""
WITH {_RECORDS_CTES}
SELECT CASE grouping(category, site) WHEN 0 THEN 'host' WHEN 1 THEN 'category' ELSE 'all' END
           AS level,
       category, site AS host, count(*) AS n_lines, count(DISTINCT phone) AS n_phones, {_TRAFFIC_SUMS}
FROM valid GROUP BY ROLLUP (category, site) HAVING count(*) > 0
"""

SESSIONS = f"""
WITH {_RECORDS_CTES},
marked AS (
    SELECT *, coalesce(millis - lag(millis) OVER (PARTITION BY phone ORDER BY millis) > 1800000,
                       true) AS opens
    FROM timed),
counted AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phone ORDER BY millis) AS session_no
    FROM marked)
SELECT phone, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS n_lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       count(DISTINCT nullif(station, '')) AS n_stations
FROM counted GROUP BY phone, session_no
"""

QUOTA_CROSSINGS = f"""
WITH {_RECORDS_CTES},
running AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS month,
           sum(bytes) OVER (PARTITION BY phone, month ORDER BY millis) AS used
    FROM timed)
SELECT phone, month, CAST(sum(bytes) AS BIGINT) AS total,
       min(event_time) FILTER (used >= 20000000) AS crossed_at,
       CAST(first(used ORDER BY millis) FILTER (used >= 20000000) AS BIGINT) AS bytes_at_crossing
FROM running GROUP BY phone, month
"""

STATION_PEAKS = f"""
WITH {_RECORDS_CTES},
busy AS (
    SELECT station, day, millis % 86400000 // 300000 AS slot, sum(bytes) AS bytes
    FROM timed GROUP BY ALL),
grid AS (SELECT *, unnest(range(288)) AS slot FROM (SELECT DISTINCT station, day FROM busy)),
loads AS (
    SELECT *, CAST(coalesce(bytes, 0) AS BIGINT) AS carried
    FROM grid LEFT JOIN busy USING (station, day, slot))
SELECT station, day, CAST(count(bytes) AS INT) AS busy_slots, max(carried) AS peak_bytes,
       day + to_minutes(5 * first(slot ORDER BY carried DESC, slot)) AS peak_at,
       list(carried ORDER BY carried)[274] AS p95_bytes
FROM loads GROUP BY station, day
"""

USAGE_SPIKES = f"""
WITH {_DAILY_CTES}
SELECT d.phone, d.day, d.total, CAST(count(*) AS INT) AS active_days, avg(e.total) AS baseline
FROM daily d JOIN daily e ON e.phone = d.phone AND e.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.phone, d.day, d.total
HAVING count(*) >= 3 AND sum(e.total) > 0 AND CAST(d.total AS HUGEINT) * count(*) > 5 * sum(e.total)
"""

USAGE_CELLS = f"""
WITH {_DAILY_CTES}
SELECT phone AS row_key, 'usage' AS family, qualifier, epoch_ms(day) AS version,
       CAST(amount AS VARCHAR) AS value
FROM daily UNPIVOT (amount FOR qualifier IN (up, down, total))
WHERE phone <> ''
QUALIFY row_number() OVER (PARTITION BY phone, qualifier ORDER BY day DESC) <= 7
"""

DEVICE_GROUPS = f"""
WITH RECURSIVE {_RECORDS_CTES},
phones AS (SELECT phone, sum(bytes) AS bytes FROM valid WHERE phone <> '' GROUP BY phone),
uses AS (SELECT DISTINCT phone, device FROM valid WHERE phone <> '' AND device <> ''),
reached (phone, other) AS (
    SELECT phone, phone FROM phones
    UNION
    SELECT r.phone, b.phone
    FROM reached r JOIN uses a ON a.phone = r.other JOIN uses b ON b.device = a.device),
grouped AS (SELECT phone, min(other) AS group_phone FROM reached GROUP BY phone)
SELECT phone, group_phone, count(*) OVER (PARTITION BY group_phone) AS group_size,
       CAST(sum(bytes) OVER (PARTITION BY group_phone) AS BIGINT) AS group_total
FROM grouped JOIN phones USING (phone)
"""

STATION_HOURS = f"""
WITH {_RECORDS_CTES}
SELECT station, date_trunc('hour', event_time) AS hour_start, count(*) AS n_lines,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(max(bytes) AS BIGINT) AS max_bytes
FROM timed GROUP BY ALL
"""

STATION_HANDOVERS = f"""
WITH {_RECORDS_CTES},
steps AS (
    SELECT *, lag(station) OVER own AS from_station, millis - lag(millis) OVER own AS gap
    FROM (SELECT DISTINCT phone, millis, station, day
          FROM timed WHERE phone <> '' AND station <> '')
    WINDOW own AS (PARTITION BY phone ORDER BY millis, station))
SELECT day, from_station, station AS to_station, count(*) AS n_handovers,
       count(DISTINCT phone) AS n_phones,
       count(*) / sum(count(*)) OVER (PARTITION BY day, from_station) AS share
FROM steps WHERE station <> from_station AND gap <= 1800000 GROUP BY day, from_station, station
"""
