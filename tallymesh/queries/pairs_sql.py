"""DuckDB reference SQL for the IP pair queries."""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _is_valid_ip_sql(ip_expr: str) -> str:
    return rf"regexp_full_match({ip_expr}, '{_OCTET}(\.{_OCTET}){{3}}')"


def _ip_octets_sql(ip_expr: str) -> str:
    return f"TRY_CAST(string_split({ip_expr}, '.') AS BIGINT[])"


def _ip_to_number_sql(ip_expr: str) -> str:
    return f"list_reduce({_ip_octets_sql(ip_expr)}, lambda high, low: high * 256 + low)"


_SPLIT_LINES = r"""
SELECT *, regexp_extract_all(coalesce(line, ''), '[^, \t\n\v\f\r]+') AS fields FROM log_lines
"""

VALID_LINES = f"""
SELECT *, fields[1] AS src_ip, fields[2] AS dst_ip
FROM ({_SPLIT_LINES}) WHERE {_is_valid_ip_sql("fields[1]")} AND {_is_valid_ip_sql("fields[2]")}
"""

VALID_FLOWS = f"SELECT * FROM flows WHERE {_is_valid_ip_sql('src_ip')} AND {_is_valid_ip_sql('dst_ip')}"

TIMED_FLOWS = f"{VALID_FLOWS} AND started_at IS NOT NULL"

FLOW_PAIR_COUNTS = (
    f"SELECT src_ip, dst_ip, count(*) AS n FROM ({VALID_FLOWS}) GROUP BY ALL"
)

_ADDRESSES = f"SELECT DISTINCT unnest([src_ip, dst_ip]) AS ip FROM ({VALID_FLOWS})"

_ADDRESS_ZONES = f"""
SELECT ip, zone_name
FROM (SELECT ip, {_ip_to_number_sql("ip")} AS number FROM ({_ADDRESSES}))
LEFT JOIN (SELECT zone_name, {_ip_to_number_sql("split_part(cidr, '/', 1)")} AS low,
                  1::BIGINT << (32 - split_part(cidr, '/', 2)::INT) AS size FROM subnets)
       ON number >= low AND number < low + size
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY size) = 1
"""

PARSED_LINES = f"SELECT * EXCLUDE (fields) FROM ({VALID_LINES})"

LOG_PAIR_COUNTS = (
    f"SELECT src_ip, dst_ip, count(*) AS n FROM ({VALID_LINES}) GROUP BY ALL"
)

LOG_QUALITY = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (len(fields) = 0) AS n_blank,
       count(*) FILTER (len(fields) = 1) AS n_short,
       count(*) FILTER (len(fields) > 1 AND NOT ok) AS n_bad_address,
       count(*) FILTER (ok) AS n_valid,
       count(DISTINCT fields[1:2]) FILTER (ok) AS n_pairs
FROM (SELECT *, {_is_valid_ip_sql("fields[1]")} AND {_is_valid_ip_sql("fields[2]")} AS ok FROM ({_SPLIT_LINES}))
GROUP BY ALL
"""

PAIR_MEAN_SIZES = f"""
SELECT src_ip, dst_ip, count(*) AS n, count(size) AS n_sized, avg(size) AS mean_bytes
FROM (SELECT *, if(regexp_full_match(fields[3], '[0-9]{{1,15}}'), fields[3], NULL)::BIGINT AS size
      FROM ({VALID_LINES}))
GROUP BY ALL
"""

UNDIRECTED_PAIR_COUNTS = f"""
SELECT if(ordered, src_ip, dst_ip) AS ip_a, if(ordered, dst_ip, src_ip) AS ip_b, count(*) AS n
FROM (SELECT *, {_ip_octets_sql("src_ip")} <= {_ip_octets_sql("dst_ip")} AS ordered FROM ({VALID_FLOWS}))
GROUP BY ALL
"""

PAIR_BYTE_STATS = f"""
SELECT src_ip, dst_ip, count(*) AS n, sum(n_bytes)::BIGINT AS total, avg(n_bytes) AS mean,
       min(n_bytes) AS min_value, max(n_bytes) AS max_value
FROM ({VALID_FLOWS}) GROUP BY ALL
"""

PAIR_SERVICES = f"""
SELECT src_ip, dst_ip, (sum(uses) OVER pair)::BIGINT AS n, count(*) OVER pair AS n_services,
       main_protocol, dst_port AS main_port, uses / sum(uses) OVER pair AS main_share
FROM (SELECT src_ip, dst_ip, lower(protocol) AS main_protocol, dst_port, count(*) AS uses
      FROM ({VALID_FLOWS}) WHERE protocol IS NOT NULL AND dst_port IS NOT NULL GROUP BY ALL)
WINDOW pair AS (PARTITION BY src_ip, dst_ip)
QUALIFY row_number() OVER (pair ORDER BY uses DESC, dst_port, main_protocol) = 1
"""

COOCCURRING_ADDRESSES = f"""
WITH visits AS (SELECT DISTINCT user_id, started_at::DATE AS day, dst_ip,
                       {_ip_to_number_sql("dst_ip")} AS number
                FROM flows WHERE {_is_valid_ip_sql("dst_ip")})
SELECT a.dst_ip AS ip_a, b.dst_ip AS ip_b, count(*) AS n
FROM visits a JOIN visits b USING (user_id, day) WHERE a.number < b.number GROUP BY ALL
"""

TOP_PAIRS = f"""
SELECT (row_number() OVER ranking)::INT AS place, src_ip, dst_ip, n, n / sum(n) OVER () AS share,
       sum(n) OVER ranking / sum(n) OVER () AS running_share
FROM ({FLOW_PAIR_COUNTS})
WINDOW ranking AS (ORDER BY n DESC, {_ip_octets_sql("src_ip")}, {_ip_octets_sql("dst_ip")})
QUALIFY place <= 100
"""

TOP_PEERS = f"""
SELECT src_ip,
       (row_number() OVER (PARTITION BY src_ip ORDER BY n DESC, {_ip_octets_sql("dst_ip")}))::INT AS place,
       dst_ip, n, n / sum(n) OVER (PARTITION BY src_ip) AS share
FROM ({FLOW_PAIR_COUNTS}) QUALIFY place <= 3
"""

ADDRESS_PROFILES = f"""
WITH pairs AS ({FLOW_PAIR_COUNTS}), peers AS (FROM pairs WHERE src_ip <> dst_ip)
SELECT ip,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM pairs WHERE src_ip = ip) AS n_out,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM pairs WHERE dst_ip = ip) AS n_in,
       (SELECT count(*) FROM peers WHERE src_ip = ip) AS n_targets,
       (SELECT count(*) FROM peers WHERE dst_ip = ip) AS n_sources,
       (SELECT count(*) FROM peers a JOIN peers b ON (a.src_ip, a.dst_ip) = (b.dst_ip, b.src_ip)
        WHERE a.src_ip = ip) AS n_mutual
FROM ({_ADDRESSES})
"""

PREFIX_PAIR_COUNTS = f"""
SELECT 8 * octets AS prefix_len,
       array_to_string(string_split(src_ip, '.')[:octets], '.') || repeat('.0', 4 - octets)
           AS src_net,
       array_to_string(string_split(dst_ip, '.')[:octets], '.') || repeat('.0', 4 - octets)
           AS dst_net,
       sum(n)::BIGINT AS n, count(*) AS n_pairs
FROM (SELECT *, unnest([1, 2, 3]) AS octets FROM ({FLOW_PAIR_COUNTS})) GROUP BY ALL
"""

ZONE_TRAFFIC = f"""
WITH zones AS ({_ADDRESS_ZONES})
SELECT s.zone_name AS src_zone, d.zone_name AS dst_zone, count(*) AS n,
       count(DISTINCT (src_ip, dst_ip)) AS n_pairs, avg(n_bytes) AS mean_bytes
FROM ({VALID_FLOWS}) JOIN zones s ON s.ip = src_ip JOIN zones d ON d.ip = dst_ip GROUP BY ALL
"""

ZONE_TRIANGLES = f"""
WITH zones AS (FROM ({_ADDRESS_ZONES}) WHERE zone_name IS NOT NULL),
edges AS (SELECT DISTINCT least(src_ip, dst_ip) AS a, greatest(src_ip, dst_ip) AS b
          FROM ({VALID_FLOWS}) WHERE src_ip <> dst_ip),
corners AS (SELECT list_sort([za.zone_name, zb.zone_name, zc.zone_name]) AS names
            FROM edges x JOIN edges y ON x.b = y.a JOIN edges z ON z.a = x.a AND z.b = y.b
            JOIN zones za ON za.ip = x.a JOIN zones zb ON zb.ip = x.b JOIN zones zc ON zc.ip = y.b)
SELECT names[1] AS zone_a, names[2] AS zone_b, names[3] AS zone_c,
       list_unique(names)::INT AS n_colors, count(*) AS n_triangles
FROM corners GROUP BY ALL
"""

PAIR_SESSIONS = f"""
WITH marked AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY src_ip, dst_ip ORDER BY started_at)
              >= INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM ({TIMED_FLOWS}))),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src_ip, dst_ip ORDER BY started_at) AS nth
    FROM marked)
SELECT src_ip, dst_ip, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n,
       sum(n_bytes)::BIGINT AS total_bytes
FROM numbered GROUP BY src_ip, dst_ip, nth
"""

_DAILY_COUNTS = f"""
SELECT src_ip, dst_ip, started_at::DATE AS day, count(*) AS n FROM ({TIMED_FLOWS}) GROUP BY ALL
"""

DAILY_PAIR_CHURN = f"""
WITH active AS (SELECT src_ip || ' ' || dst_ip AS pair, day FROM ({_DAILY_COUNTS}))
SELECT day, count(*) AS n_pairs,
       count(*) FILTER (pair NOT IN (SELECT pair FROM active WHERE day < today.day)) AS n_new,
       count(*) FILTER (pair IN (SELECT pair FROM active WHERE day = today.day - 1)) AS n_kept,
       (SELECT count(*) FROM (SELECT pair FROM active WHERE day = today.day - 1
                              EXCEPT SELECT pair FROM active WHERE day = today.day)) AS n_lost
FROM active today GROUP BY day
"""

PAIR_COUNT_SPIKES = f"""
WITH daily AS ({_DAILY_COUNTS}),
compared AS (
    SELECT *, least(7, day - (SELECT min(day) FROM daily)) AS n_days,
           (SELECT coalesce(sum(n), 0) FROM daily
            WHERE src_ip = d.src_ip AND dst_ip = d.dst_ip AND day BETWEEN d.day - 7 AND d.day - 1)
               AS n_before
    FROM daily d WHERE n >= 20)
SELECT src_ip, dst_ip, day, n, n_before / n_days AS mean_before
FROM compared WHERE n_days > 0 AND n * n_days > 5 * n_before
"""

PAIR_GAPS = f"""
SELECT src_ip, dst_ip, count(gap) AS n_gaps, avg(gap) / 1e6 AS mean_gap,
       stddev_pop(gap) / avg(gap) AS variation
FROM (SELECT *, micros - lag(micros) OVER (PARTITION BY src_ip, dst_ip ORDER BY micros) AS gap
      FROM (SELECT DISTINCT src_ip, dst_ip, epoch_us(started_at) AS micros FROM ({TIMED_FLOWS})))
GROUP BY src_ip, dst_ip HAVING n_gaps >= 10
"""

PAIR_PEAKS = f"""
WITH changes AS (
    SELECT src_ip, dst_ip, unnest([1, -1]) AS change,
           unnest([started_at, started_at + to_milliseconds(duration_ms)]) AS peak_at
    FROM (SELECT DISTINCT * FROM ({TIMED_FLOWS}) WHERE duration_ms > 0))
FROM (SELECT src_ip, dst_ip,
             (sum(change) OVER (PARTITION BY src_ip, dst_ip ORDER BY peak_at))::BIGINT AS peak,
             peak_at
      FROM changes)
QUALIFY row_number() OVER (PARTITION BY src_ip, dst_ip ORDER BY peak DESC, peak_at) = 1
"""

ADDRESS_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([src_ip, dst_ip]) AS ip, unnest([dst_ip, src_ip]) AS other
    FROM ({VALID_FLOWS})),
labelled(ip, smallest) USING KEY (ip) AS (
    SELECT ip, {_ip_octets_sql("ip")} FROM ({_ADDRESSES})
    UNION ALL
    SELECT links.other, min(labelled.smallest)
    FROM labelled JOIN links USING (ip) JOIN recurring.labelled known ON known.ip = links.other
    WHERE labelled.smallest < known.smallest GROUP BY links.other)
SELECT ip, array_to_string(smallest, '.') AS component,
       count(*) OVER (PARTITION BY smallest) AS n_addresses
FROM labelled
"""

SIMILAR_SOURCES = f"""
WITH sets AS (SELECT src_ip, dst_ip, {_ip_to_number_sql("src_ip")} AS number,
                     count(*) OVER (PARTITION BY src_ip) AS size
              FROM ({FLOW_PAIR_COUNTS}) QUALIFY size >= 5)
SELECT a.src_ip AS ip_a, b.src_ip AS ip_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b USING (dst_ip) WHERE a.number < b.number
GROUP BY a.src_ip, b.src_ip, a.size, b.size HAVING similarity >= 0.6
"""

EXPOSED_ADDRESSES = f"""
WITH RECURSIVE contacts AS MATERIALIZED ({TIMED_FLOWS} AND src_ip <> dst_ip),
chains(ip, arrival, hops) AS (
    SELECT dst_ip, min(started_at), 1 FROM contacts WHERE hostile = 1 GROUP BY dst_ip
    UNION ALL
    SELECT dst_ip, min(started_at), hops + 1
    FROM chains JOIN contacts ON src_ip = ip AND started_at > arrival GROUP BY dst_ip, hops)
SELECT ip, min(arrival) AS exposed_at, min(hops) AS min_hops FROM chains GROUP BY ip
"""

ATTRIBUTED_LINES = f"""
WITH lines AS (
    SELECT line_id, src_ip, dst_ip, try_strptime(fields[4], '%Y-%m-%dT%H:%M:%S') AS parsed,
           if(strftime(parsed, '%Y-%m-%dT%H:%M:%S') = fields[4] AND year(parsed) > 0, parsed, NULL)
               AS logged_at
    FROM ({VALID_LINES}))
SELECT line_id, l.src_ip, l.dst_ip, logged_at, user_id, started_at AS seen_at
FROM lines l LEFT JOIN flows f
  ON l.src_ip = f.src_ip AND user_id IS NOT NULL AND started_at <= logged_at
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY started_at DESC, flow_id DESC) = 1
"""
