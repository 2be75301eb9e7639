"""DuckDB SQL batch queries that compute the expected final results of the streaming queries."""

from tallymesh.queries.graphs_sql import DESCRIBED_TRIANGLES
from tallymesh.queries.means_sql import DISTINCT_TIMED_READINGS, TIMED_READINGS
from tallymesh.queries.pairs_sql import VALID_FLOWS
from tallymesh.queries.pictures_sql import PAINTED_CELLS

_ON_TIME_FLOWS = f"""
SELECT DISTINCT * FROM ({VALID_FLOWS})
WHERE received_at BETWEEN started_at AND started_at + INTERVAL 2 HOUR
"""

PAIR_WINDOWS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, started_at) AS window_start, src_ip, dst_ip, count(*) AS n,
       sum(n_bytes)::BIGINT AS total_bytes
FROM ({_ON_TIME_FLOWS}) GROUP BY ALL
"""

FAN_OUT_ALERTS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) - to_minutes(back) AS window_start, src_ip,
       count(DISTINCT dst_ip) AS n_targets
FROM (SELECT *, unnest([0, 5]) AS back FROM ({VALID_FLOWS}) WHERE src_ip <> dst_ip)
GROUP BY ALL HAVING n_targets >= 20
"""

PAIR_REPLIES = f"""
WITH kept AS (FROM ({_ON_TIME_FLOWS}) WHERE src_ip <> dst_ip)
SELECT src_ip, dst_ip, count(*) AS n,
       count(*) FILTER (EXISTS (
           FROM kept back WHERE back.src_ip = ask.dst_ip AND back.dst_ip = ask.src_ip
           AND back.started_at BETWEEN ask.started_at AND ask.started_at + INTERVAL 5 SECOND
       )) AS n_answered
FROM kept ask GROUP BY src_ip, dst_ip
"""

SLIDING_MEANS = f"""
SELECT metric, time_bucket(INTERVAL 15 MINUTE, measured_at) - to_minutes(back) AS window_start,
       count(*) AS n, avg(val) AS mean
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({DISTINCT_TIMED_READINGS})) GROUP BY ALL
"""

DECAYED_MEANS = f"""
SELECT probe_id, metric, count(*) AS n, max(measured_at) AS last_at,
       sum(weight * val) / sum(weight) AS mean
FROM (SELECT *, pow(0.5, epoch(max(measured_at) OVER (PARTITION BY probe_id, metric) - measured_at)
                         / (6 * 3600)) AS weight
      FROM ({TIMED_READINGS}))
GROUP BY ALL
"""

HOURLY_CLOSURES = f"""
SELECT *, (sum(n_closed) OVER (ORDER BY hour_start))::BIGINT AS n_total
FROM (SELECT date_trunc('hour', closed_at) AS hour_start, count(*) AS n_closed
      FROM ({DESCRIBED_TRIANGLES}) GROUP BY ALL)
"""

COLOR_AREAS = f"""
SELECT color, count(*) AS n_cells, count(DISTINCT tri_id) AS n_shapes
FROM ({PAINTED_CELLS}) GROUP BY ALL
"""
