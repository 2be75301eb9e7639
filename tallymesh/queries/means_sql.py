"""DuckDB reference SQL for the mean queries."""

FINITE_READINGS = "SELECT * FROM readings WHERE isfinite(val)"

TIMED_READINGS = f"{FINITE_READINGS} AND measured_at IS NOT NULL"

DISTINCT_TIMED_READINGS = f"SELECT DISTINCT * FROM ({TIMED_READINGS})"

_RECORD = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4)
_RAW_FIELDS = ", ".join(
    f"regexp_extract(line, '^{_RECORD}$', {group})" for group in (1, 2, 3, 4)
)

ACCEPTED_MEASUREMENTS = rf"""
WITH quoted AS (
    SELECT list_transform([{_RAW_FIELDS}],
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM reading_lines WHERE regexp_full_match(line, '{_RECORD}'))
SELECT fields[1] AS site, fields[2] AS metric,
       try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS measured_at,
       TRY_CAST(fields[4] AS DOUBLE) AS val
FROM quoted
WHERE (fields[3] IS NULL OR strftime(measured_at, '%Y-%m-%d %H:%M:%S') = fields[3])
  AND (fields[4] IS NULL
       OR isfinite(val) AND regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
"""

SITE_MEANS = f"""
SELECT site, metric, count(val) AS n, avg(val) AS mean FROM ({ACCEPTED_MEASUREMENTS}) GROUP BY ALL
"""

HOURLY_INTAKE = """
SELECT metric, date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
       max(val) FILTER (isfinite(val)) AS max_value
FROM readings GROUP BY ALL
"""

CORRECTED_SERIES_MEANS = """
WITH fixes AS (
    FROM reading_fixes WHERE kind IN ('set', 'void')
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY fixed_at DESC, fix_id DESC) = 1),
corrected AS (
    SELECT probe_id, metric, if(kind = 'set', fixes.val, r.val) AS val
    FROM (SELECT DISTINCT * FROM readings) r LEFT JOIN fixes USING (reading_id)
    WHERE kind IS DISTINCT FROM 'void')
SELECT probe_id, metric, count(*) AS n, avg(val) AS mean
FROM corrected WHERE isfinite(val) GROUP BY ALL
"""

MEAN_FLOW_SIZE = "SELECT count(n_bytes) AS n, avg(n_bytes) AS mean FROM flows"

SERIES_MEANS = """
SELECT probe_id, metric, count(*) FILTER (isfinite(val)) AS n,
       avg(val) FILTER (isfinite(val)) AS mean
FROM readings GROUP BY ALL
"""

WEIGHTED_MEANS = f"""
SELECT probe_id, metric, count(*) AS n, sum(n_samples)::BIGINT AS total_weight,
       sum(val * n_samples) / sum(n_samples) AS mean
FROM ({FINITE_READINGS}) WHERE n_samples > 0 GROUP BY ALL
"""

MEANS_WITH_SPREAD = f"""
SELECT probe_id, metric, count(*) AS n, avg(val) AS mean, stddev_samp(val) AS std_dev,
       stddev_samp(val) / sqrt(count(*)) AS std_error
FROM ({FINITE_READINGS}) GROUP BY ALL
"""

MEANS_BY_GRAIN = f"""
SELECT metric, grain, period_start, count(*) AS n, avg(val) AS mean
FROM (SELECT metric, val, unnest(['hour', 'day', 'all']) AS grain,
             unnest([date_trunc('hour', measured_at), date_trunc('day', measured_at), NULL])
                 AS period_start
      FROM ({TIMED_READINGS}))
GROUP BY ALL
"""

TIME_WEIGHTED_MEANS = f"""
WITH points AS (
    SELECT probe_id, metric, measured_at AS since, arg_max(val, reading_id) AS val
    FROM ({TIMED_READINGS}) GROUP BY ALL),
holds AS (
    SELECT *, least(lead(since) OVER (PARTITION BY probe_id, metric ORDER BY since),
                    since + INTERVAL 6 HOUR) AS till
    FROM points),
pieces AS (
    SELECT *, epoch_us(least(till, (day + 1)::TIMESTAMP))
              - epoch_us(greatest(since, day::TIMESTAMP)) AS held
    FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS day FROM holds))
SELECT probe_id, metric, day, sum(held) / 1e6 AS held_seconds, sum(val * held) / sum(held) AS mean
FROM pieces WHERE held > 0 GROUP BY ALL
"""

MOVING_MEANS = f"""
SELECT reading_id, probe_id, metric, measured_at, count(*) OVER recent AS n,
       avg(val) OVER recent AS mean
FROM ({DISTINCT_TIMED_READINGS})
WINDOW recent AS (PARTITION BY probe_id, metric ORDER BY epoch_us(measured_at)
                  RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

GAP_FILLED_HOURLY_MEANS = f"""
WITH hours AS (
    SELECT probe_id, metric, date_trunc('hour', measured_at) AS hour_start, count(*) AS n,
           avg(val) AS mean
    FROM ({TIMED_READINGS}) GROUP BY ALL),
steps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS apart,
           lead(mean) OVER series AS next_mean
    FROM hours WINDOW series AS (PARTITION BY probe_id, metric ORDER BY hour_start))
FROM hours
UNION ALL
SELECT probe_id, metric, hour_start + to_hours(k), 0, (mean * (apart - k) + next_mean * k) / apart
FROM (SELECT *, unnest(range(1, apart)) AS k FROM steps WHERE apart <= 7)
"""

LEVEL_SHIFTS = f"""
WITH used AS ({TIMED_READINGS}),
days AS (SELECT DISTINCT probe_id, metric, measured_at::DATE AS day FROM used),
splits AS (
    SELECT days.*, val, measured_at < day AS early
    FROM days JOIN used ON days.probe_id IS NOT DISTINCT FROM used.probe_id
                       AND days.metric IS NOT DISTINCT FROM used.metric)
FROM (SELECT probe_id, metric, day,
             count(*) FILTER (early) AS n_before, avg(val) FILTER (early) AS mean_before,
             count(*) FILTER (NOT early) AS n_after, avg(val) FILTER (NOT early) AS mean_after,
             corr(val, early::INT) ** 2 AS explained
      FROM splits GROUP BY probe_id, metric, day
      HAVING least(n_before, n_after) >= 10 AND min(val) < max(val))
QUALIFY row_number() OVER (PARTITION BY probe_id, metric ORDER BY explained DESC, day) = 1
"""

TRIMMED_MEANS = f"""
SELECT metric, n, n - 2 * (n // 10) AS n_kept,
       avg(val) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean,
       median(val) AS median
FROM (SELECT *, count(*) OVER (PARTITION BY metric) AS n,
             row_number() OVER (PARTITION BY metric ORDER BY val) AS place
      FROM ({FINITE_READINGS}))
GROUP BY metric, n
"""

OUTLYING_READINGS = f"""
SELECT reading_id, probe_id, metric, val, avg(val) OVER series AS mean,
       (val - avg(val) OVER series) / nullif(stddev_samp(val) OVER series, 0) AS z
FROM (SELECT DISTINCT * FROM ({FINITE_READINGS}))
WINDOW series AS (PARTITION BY probe_id, metric)
QUALIFY abs(z) > 3 AND min(val) OVER series < max(val) OVER series
"""

CLIPPED_MEANS = f"""
WITH RECURSIVE passes(probe_id, metric, n, kept, n_before) AS (
    SELECT probe_id, metric, count(*), list(val), count(*) + 1 FROM ({FINITE_READINGS}) GROUP BY ALL
    UNION ALL
    SELECT probe_id, metric, n,
           list_filter(kept, lambda v: (abs(v - centre) > reach) IS NOT TRUE), len(kept)
    FROM (SELECT *, list_avg(kept) AS centre, 3 * nullif(list_stddev_samp(kept), 0) AS reach
          FROM passes WHERE len(kept) < n_before))
SELECT probe_id, metric, n, len(kept) AS n_kept, list_avg(kept) AS mean
FROM passes WHERE len(kept) = n_before
"""

MEAN_CHANGES = f"""
WITH used AS (SELECT metric, probe_id, measured_at::DATE AS date, val
              FROM ({DISTINCT_TIMED_READINGS})),
days AS (SELECT metric, date, count(*) AS n, avg(val) AS mean FROM used GROUP BY ALL),
probes AS (
    SELECT u.metric, late.date AS day, probe_id, any_value(early.mean + late.mean) / 2 AS midway,
           count(*) FILTER (u.date < late.date) / any_value(early.n) AS share_before,
           count(*) FILTER (u.date = late.date) / any_value(late.n) AS share_after,
           coalesce(avg(val) FILTER (u.date < late.date), avg(val)) AS mean_before,
           coalesce(avg(val) FILTER (u.date = late.date), avg(val)) AS mean_after
    FROM days early
    JOIN days late ON late.metric IS NOT DISTINCT FROM early.metric AND late.date = early.date + 1
    JOIN used u ON u.metric IS NOT DISTINCT FROM late.metric AND u.date IN (early.date, late.date)
    GROUP BY ALL)
SELECT * EXCLUDE (midway),
       (mean_after - mean_before) * (share_before + share_after) / 2 AS level_effect,
       (share_after - share_before) * ((mean_before + mean_after) / 2 - midway) AS mix_effect
FROM probes
"""
