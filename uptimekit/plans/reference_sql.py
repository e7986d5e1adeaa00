r"""DuckDB SQL stating what the SQL-expressible queries return.

Each constant is a complete query over views named ``trace_events``,
``trace_lines`` and ``profile_lines``. The test suite runs them in DuckDB
and compares the answers with the Spark queries of the same name. They are
written independently of the Spark plans: half-up rounding uses exact
integer arithmetic, casts truncate explicitly, and number formats are
checked with the same token rules.
"""

from __future__ import annotations

# Token rules shared by the text parsers (RE2 syntax).
_SEPARATOR = r"[ \t\n\r\x0B\f]+"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_BLANK = r"^[\x00-\x20]*$"
PROFILE_HEADER_TEXT = "node_id,avg_hours_per_day,active_span_days,start_epoch,end_epoch"


def _int_token(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '{_INTEGER}') THEN try_cast({x} AS BIGINT) END"


def _finite(x: str) -> str:
    return f"(regexp_matches({x}, '{_DECIMAL}') AND isfinite(try_cast({x} AS DOUBLE)))"


def _seconds_token(x: str) -> str:
    return f"CASE WHEN {_finite(x)} THEN try_cast(trunc(try_cast({x} AS DOUBLE)) AS BIGINT) END"


EVENT_INTERVALS = """
SELECT event_id, node_id,
       try_cast(trunc(start_time) AS BIGINT) AS start_s,
       try_cast(trunc(end_time) AS BIGINT) AS end_s
FROM trace_events
WHERE event_type = '1' AND node_id IS NOT NULL
  AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND isfinite(start_time) AND isfinite(end_time)
"""

TRACE_CLASSIFIED = f"""
SELECT file_name, line_no, line, node_id, event_type, start_s, end_s,
       CASE WHEN starts_with(line, '#') THEN 'comment'
            WHEN regexp_matches(line, '{_BLANK}') THEN 'blank'
            WHEN coalesce(tok[5], '') = '' THEN 'short'
            WHEN node_id IS NULL THEN 'bad_id'
            WHEN start_s IS NULL THEN 'bad_start'
            WHEN end_s IS NULL THEN 'bad_end' END AS reason
FROM (SELECT file_name, line_no, line, tok, tok[3] AS event_type,
             {_int_token('tok[2]')} AS node_id,
             {_seconds_token('tok[4]')} AS start_s,
             {_seconds_token('tok[5]')} AS end_s
      FROM (SELECT file_name, line_no, line,
                   regexp_split_to_array(line, '{_SEPARATOR}') AS tok
            FROM trace_lines) t) p
"""

TRACE_EVENTS_PARSED = f"""
SELECT file_name, line_no, node_id, event_type, start_s, end_s
FROM ({TRACE_CLASSIFIED}) c WHERE reason IS NULL
"""

TEXT_INTERVALS = f"""
SELECT node_id, start_s, end_s FROM ({TRACE_EVENTS_PARSED}) e WHERE event_type = '1'
"""


def _machine_stats(intervals: str) -> str:
    return f"""
SELECT node_id,
       CAST(sum(greatest(end_s - start_s, 0)) AS BIGINT) AS uptime_s,
       CAST(sum(end_s - start_s) AS BIGINT) AS total_uptime_s,
       min(start_s) AS start_epoch,
       max(end_s) AS end_epoch,
       max(end_s) - min(start_s) AS span_s,
       count(*) AS n_intervals,
       count(*) FILTER (WHERE end_s < start_s) AS n_reversed
FROM ({intervals}) iv GROUP BY node_id
"""


def _profile_stats(intervals: str) -> str:
    # Half up to 4 places: floor((uptime*24*10^4*2 + span) / (2*span)) / 10^4.
    # Half up to 2 places: floor((span*100*2 + 86400) / (2*86400)) / 10^2.
    return f"""
SELECT *,
       CAST((CAST(uptime_s AS HUGEINT) * 480000 + span_s) // (2 * CAST(span_s AS HUGEINT)) AS DOUBLE)
         / 10000 AS avg_hours_per_day,
       CAST((CAST(span_s AS HUGEINT) * 200 + 86400) // 172800 AS DOUBLE) / 100 AS active_span_days
FROM ({_machine_stats(intervals)}) s WHERE span_s > 0
"""


def _profile(intervals: str) -> str:
    return f"""
SELECT node_id, avg_hours_per_day, active_span_days, start_epoch, end_epoch
FROM ({_profile_stats(intervals)}) p
"""


def _qualifying_stats(intervals: str) -> str:
    return f"""
SELECT * FROM ({_profile_stats(intervals)}) p
WHERE span_s >= 300 * 86400 AND CAST(uptime_s AS HUGEINT) * 24 >= span_s
"""


EVENT_PROFILE = _profile(EVENT_INTERVALS)
EVENT_UTILIZATION = f"""
SELECT *, avg_hours_per_day / 24 * 100 AS utilization_pct FROM ({EVENT_PROFILE}) p
"""

ACTIVE_INTERVALS = EVENT_INTERVALS

TOTAL_UPTIME = f"SELECT node_id, total_uptime_s FROM ({_machine_stats(EVENT_INTERVALS)}) s"

CLAMPED_UPTIME = f"SELECT node_id, uptime_s FROM ({_machine_stats(EVENT_INTERVALS)}) s"

OBSERVATION_WINDOW = (
    f"SELECT node_id, start_epoch, end_epoch, span_s FROM ({_machine_stats(EVENT_INTERVALS)}) s"
)

ACTIVITY_PROFILE = EVENT_PROFILE

QUALIFYING_MACHINES = f"""
SELECT node_id, avg_hours_per_day, active_span_days, start_epoch, end_epoch
FROM ({_qualifying_stats(EVENT_INTERVALS)}) q
"""

THRESHOLD_FUNNEL = f"""
SELECT count(*) AS n_profiles,
       count(*) FILTER (WHERE span_s >= 300 * 86400) AS n_span_ok,
       count(*) FILTER (WHERE CAST(uptime_s AS HUGEINT) * 24 >= span_s) AS n_hours_ok,
       count(*) FILTER (WHERE span_s >= 300 * 86400
                        AND CAST(uptime_s AS HUGEINT) * 24 >= span_s) AS n_both
FROM ({_profile_stats(EVENT_INTERVALS)}) p
"""

OVERCOUNTED_MACHINES = f"""
SELECT node_id, uptime_s, span_s, n_intervals, avg_hours_per_day
FROM ({_profile_stats(EVENT_INTERVALS)}) p WHERE uptime_s > span_s
"""

UPTIME_SIGN_AUDIT = f"""
SELECT node_id, total_uptime_s, uptime_s, n_reversed, uptime_s - total_uptime_s AS reversed_s
FROM ({_machine_stats(EVENT_INTERVALS)}) s WHERE n_reversed > 0
"""

EVENT_TYPE_AUDIT = """
SELECT event_type, count(*) AS n_rows, coalesce(event_type = '1', false) AS is_active
FROM trace_events GROUP BY event_type
"""

SOURCE_FILE_QUALITY = """
SELECT source_file,
       count(*) AS n_rows,
       count(*) FILTER (WHERE event_type = '1' AND node_id IS NOT NULL
                        AND start_time IS NOT NULL AND end_time IS NOT NULL) AS n_active,
       count(*) FILTER (WHERE node_id IS NULL OR event_type IS NULL
                        OR start_time IS NULL OR end_time IS NULL) AS n_incomplete,
       count(*) FILTER (WHERE event_type = '1' AND node_id IS NOT NULL
                        AND start_time IS NOT NULL AND end_time IS NOT NULL
                        AND trunc(end_time) < trunc(start_time)) AS n_reversed,
       count(*) FILTER (WHERE event_type IS NOT NULL
                        AND event_type NOT IN ('0', '1')) AS n_odd_type
FROM trace_events GROUP BY source_file
"""

REPEATED_EVENT_IDS = """
SELECT event_id, count(*) AS n_rows, count(DISTINCT received_at) AS n_arrivals,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trace_events GROUP BY event_id HAVING count(*) > 1
"""

READ_TRACE_LINES = "SELECT file_name, line_no, line FROM trace_lines"

PARSE_TRACE = TRACE_EVENTS_PARSED

QUARANTINE_TRACE_LINES = f"""
SELECT file_name, line_no, line, reason FROM ({TRACE_CLASSIFIED}) c WHERE reason IS NOT NULL
"""

VALIDATE_TRACE_FILES = f"""
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (WHERE reason = 'comment') AS n_comment,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'short') AS n_short,
       count(*) FILTER (WHERE reason IS NULL AND event_type = '1') AS n_active,
       count(*) FILTER (WHERE reason IS NULL AND event_type <> '1') AS n_inactive,
       count(*) FILTER (WHERE reason IN ('bad_id', 'bad_start', 'bad_end')) AS n_malformed,
       count(*) FILTER (WHERE reason IN ('bad_id', 'bad_start', 'bad_end')
                        AND event_type = '1') AS n_malformed_active,
       count(*) FILTER (WHERE reason IN ('bad_id', 'bad_start', 'bad_end')
                        AND event_type = '1') = 0 AS strict_ok
FROM ({TRACE_CLASSIFIED}) c GROUP BY file_name
"""

TEXT_TOTAL_UPTIME = f"SELECT node_id, total_uptime_s FROM ({_machine_stats(TEXT_INTERVALS)}) s"

ACTIVITY_PROFILE_JOB = _profile(TEXT_INTERVALS)

QUALIFYING_MACHINES_JOB = f"""
SELECT node_id, avg_hours_per_day, active_span_days, start_epoch, end_epoch
FROM ({_qualifying_stats(TEXT_INTERVALS)}) q
"""

WITH_UTILIZATION = EVENT_UTILIZATION

WITH_START_OFFSET = f"""
SELECT node_id, start_epoch, (start_epoch - min(start_epoch) OVER ()) / 86400 AS start_day_offset
FROM ({EVENT_PROFILE}) p
"""


def _quartiled(profile: str) -> str:
    return f"""
SELECT p.*,
       CASE WHEN e.n < 4 THEN 0
            WHEN p.active_span_days IS NULL THEN NULL
            WHEN p.active_span_days <= e.q[1] THEN 1
            WHEN p.active_span_days <= e.q[2] THEN 2
            WHEN p.active_span_days <= e.q[3] THEN 3
            ELSE 4 END AS quartile_no
FROM ({profile}) p,
     (SELECT count(*) AS n,
             quantile_cont(active_span_days, [0.25, 0.5, 0.75]) AS q FROM ({profile}) x) e
"""


def _labelled(profile: str) -> str:
    return f"""
SELECT *, ['Geral', 'Q1 (Curto)', 'Q2 (Médio)', 'Q3 (Longo)', 'Q4 (Muito Longo)'][quartile_no + 1]
          AS lifespan_quartile
FROM ({_quartiled(profile)}) q
"""


LIFESPAN_QUARTILE = f"""
SELECT node_id, active_span_days, lifespan_quartile, CAST(quartile_no AS INTEGER) AS quartile_no
FROM ({_labelled(EVENT_PROFILE)}) l
"""

ENRICHED = f"""
SELECT node_id, avg_hours_per_day, active_span_days, start_epoch, end_epoch,
       avg_hours_per_day / 24 * 100 AS utilization_pct, lifespan_quartile
FROM ({_labelled(EVENT_PROFILE)}) l
"""

ENRICHED_PROFILE = ENRICHED

FLEET_COUNT = f"SELECT count(*) AS n FROM ({EVENT_PROFILE}) p"


def _top(source: str, by: str, cols: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {by} DESC, node_id) AS INTEGER) AS rank, node_id, {cols}
FROM ({source}) s ORDER BY {by} DESC, node_id LIMIT 5
"""


TOP_UTILIZATION = _top(EVENT_UTILIZATION, "utilization_pct", "utilization_pct, active_span_days")

TOP_DAILY_HOURS = _top(EVENT_PROFILE, "avg_hours_per_day", "avg_hours_per_day, active_span_days")

QUALIFYING_TOP_DAILY_HOURS = _top(
    QUALIFYING_MACHINES, "avg_hours_per_day", "avg_hours_per_day, active_span_days"
)

PROFILE_PREVIEW = f"SELECT * FROM ({EVENT_PROFILE}) p ORDER BY node_id LIMIT 5"

MEDIAN_UTILIZATION = f"SELECT median(utilization_pct) AS median_pct FROM ({EVENT_UTILIZATION}) u"

UTILIZATION_ECDF = f"""
SELECT utilization_pct, n_le, n_le / n AS ecdf
FROM (SELECT utilization_pct,
             CAST(sum(c) OVER (ORDER BY utilization_pct) AS BIGINT) AS n_le,
             sum(c) OVER () AS n
      FROM (SELECT utilization_pct, count(*) AS c FROM ({EVENT_UTILIZATION}) u
            GROUP BY utilization_pct) g) w
"""


def _histogram(values: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT x FROM ({values}) s WHERE x IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin,
             lo + (i - 1) * (hi - lo) / {bins} AS bin_lo,
             lo + i * (hi - lo) / {bins} AS bin_hi
      FROM r, range(1, {bins} + 1) g(i))
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM v WHERE v.x >= b.bin_lo
                                 AND (v.x < b.bin_hi OR b.bin = {bins})) AS n
FROM b
"""


UTILIZATION_HISTOGRAM = _histogram(f"SELECT utilization_pct AS x FROM ({EVENT_UTILIZATION}) u", 30)


def _kde(values: str, points: int) -> str:
    return f"""
WITH v AS (SELECT x FROM ({values}) s WHERE x IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi,
              stddev_samp(x) * pow(count(*), -0.2) AS h
       FROM v HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / {points - 1} AS x, n, h, lo, hi
      FROM st, range(0, {points}) r(j))
SELECT point, g.x,
       sum(exp(-0.5 * ((g.x - v.x) / h) * ((g.x - v.x) / h))) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * ((g.x - v.x) / h) * ((g.x - v.x) / h))) / (n * h * sqrt(2 * pi()))
         * n * (hi - lo) / 30 AS scaled_count
FROM g, v GROUP BY point, g.x, n, h, lo, hi
"""


UTILIZATION_KDE = _kde(f"SELECT utilization_pct AS x FROM ({EVENT_UTILIZATION}) u", 200)

MARGINAL_DENSITIES = f"""
SELECT 'active_span_days' AS variable, point, x, density
FROM ({_kde(f"SELECT active_span_days AS x FROM ({EVENT_UTILIZATION}) u", 200)}) a
UNION ALL
SELECT 'utilization_pct' AS variable, point, x, density
FROM ({_kde(f"SELECT utilization_pct AS x FROM ({EVENT_UTILIZATION}) u", 200)}) b
"""


def _auto_histogram(values: str, variable: str) -> str:
    return f"""
WITH v AS (SELECT x FROM ({values}) s WHERE x IS NOT NULL),
st AS (SELECT count(*) AS n, min(x) AS lo0, max(x) AS hi0,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
       FROM v HAVING count(*) > 0),
w AS (SELECT *, (hi0 - lo0) / (log2(n) + 1) AS w1, 2 * iqr * pow(n, -1.0 / 3) AS w2 FROM st),
k AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi,
             CASE WHEN lo0 = hi0 THEN 1
                  ELSE greatest(1, CAST(ceil((hi0 - lo0) /
                       CASE WHEN w2 > 0 THEN least(w1, w2) ELSE w1 END) AS BIGINT)) END AS k
      FROM w),
b AS (SELECT CAST(i AS INTEGER) AS bin, k, lo + (i - 1) * (hi - lo) / k AS bin_lo,
             lo + i * (hi - lo) / k AS bin_hi
      FROM k, range(1, 100000) g(i) WHERE i <= k)
SELECT '{variable}' AS variable, bin, bin_lo, bin_hi,
       (SELECT count(*) FROM v WHERE v.x >= b.bin_lo AND (v.x < b.bin_hi OR b.bin = b.k)) AS n
FROM b
"""


MARGINALS = f"""
SELECT * FROM ({_auto_histogram(
    f"SELECT active_span_days AS x FROM ({EVENT_UTILIZATION}) u", "active_span_days")}) a
UNION ALL
SELECT * FROM ({_auto_histogram(
    f"SELECT utilization_pct AS x FROM ({EVENT_UTILIZATION}) u", "utilization_pct")}) b
"""

BOX_STATS = f"""
WITH e AS ({ENRICHED}),
q AS (SELECT lifespan_quartile, count(*) AS n,
             quantile_cont(utilization_pct, 0.25) AS q1,
             quantile_cont(utilization_pct, 0.5) AS median,
             quantile_cont(utilization_pct, 0.75) AS q3
      FROM e GROUP BY lifespan_quartile)
SELECT q.lifespan_quartile, q.n, q1, median, q3,
       min(utilization_pct) FILTER (WHERE utilization_pct >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(utilization_pct) FILTER (WHERE utilization_pct <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE utilization_pct < q1 - 1.5 * (q3 - q1)
                        OR utilization_pct > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN e USING (lifespan_quartile)
GROUP BY q.lifespan_quartile, q.n, q1, median, q3
"""

BOX_POINTS = f"""
WITH e AS ({ENRICHED}),
q AS (SELECT lifespan_quartile,
             quantile_cont(utilization_pct, 0.25) AS q1,
             quantile_cont(utilization_pct, 0.75) AS q3
      FROM e GROUP BY lifespan_quartile)
SELECT node_id, lifespan_quartile, utilization_pct,
       (utilization_pct < q1 - 1.5 * (q3 - q1) OR utilization_pct > q3 + 1.5 * (q3 - q1))
         AS is_outlier
FROM e JOIN q USING (lifespan_quartile)
"""

LINEAR_FIT = f"""
SELECT regr_count(utilization_pct, active_span_days) AS n,
       regr_slope(utilization_pct, active_span_days) AS slope,
       regr_intercept(utilization_pct, active_span_days) AS intercept,
       corr(active_span_days, utilization_pct) AS r
FROM ({EVENT_UTILIZATION}) u
"""

FEATURE_ROWS = f"""
SELECT node_id, active_span_days, utilization_pct,
       (start_epoch - min(start_epoch) OVER ()) / 86400 AS start_day_offset
FROM ({EVENT_UTILIZATION}) u
"""

STANDARDIZE_FEATURES = f"""
WITH f AS (SELECT * FROM ({FEATURE_ROWS}) r
           WHERE active_span_days IS NOT NULL AND utilization_pct IS NOT NULL
             AND start_day_offset IS NOT NULL),
s AS (SELECT count(*) AS n,
             avg(active_span_days) AS m1, stddev_pop(active_span_days) AS s1,
             avg(utilization_pct) AS m2, stddev_pop(utilization_pct) AS s2,
             avg(start_day_offset) AS m3, stddev_pop(start_day_offset) AS s3 FROM f)
SELECT node_id,
       CASE WHEN s1 > 0 THEN (active_span_days - m1) / s1 ELSE 0 END AS z_span,
       CASE WHEN s2 > 0 THEN (utilization_pct - m2) / s2 ELSE 0 END AS z_util,
       CASE WHEN s3 > 0 THEN (start_day_offset - m3) / s3 ELSE 0 END AS z_start
FROM f, s WHERE n >= 5
"""


# Eigenvalues of the 3x3 covariance matrix of the z-scores, C = Z'Z / (n - 1),
# in closed form for a symmetric matrix (trigonometric solution of the cubic).
_PCA_EIGEN = f"""
WITH c AS (
  SELECT count(*) AS n,
         sum(z_span * z_span) / (count(*) - 1) AS a11,
         sum(z_util * z_util) / (count(*) - 1) AS a22,
         sum(z_start * z_start) / (count(*) - 1) AS a33,
         sum(z_span * z_util) / (count(*) - 1) AS a12,
         sum(z_span * z_start) / (count(*) - 1) AS a13,
         sum(z_util * z_start) / (count(*) - 1) AS a23
  FROM ({STANDARDIZE_FEATURES}) z),
m AS (
  SELECT *, (a11 + a22 + a33) / 3 AS q,
         sqrt(((a11 - (a11 + a22 + a33) / 3) ^ 2 + (a22 - (a11 + a22 + a33) / 3) ^ 2
               + (a33 - (a11 + a22 + a33) / 3) ^ 2
               + 2 * (a12 * a12 + a13 * a13 + a23 * a23)) / 6) AS p
  FROM c WHERE n >= 5),
r AS (
  SELECT *,
         CASE WHEN p = 0 THEN 0 ELSE
           ((a11 - q) * ((a22 - q) * (a33 - q) - a23 * a23)
            - a12 * (a12 * (a33 - q) - a23 * a13)
            + a13 * (a12 * a23 - (a22 - q) * a13)) / (2 * p * p * p) END AS det_half
  FROM m),
e AS (
  SELECT *, acos(least(1.0, greatest(-1.0, det_half))) / 3 AS phi FROM r)
SELECT *, q + 2 * p * cos(phi) AS l1,
       3 * q - (q + 2 * p * cos(phi)) - (q + 2 * p * cos(phi + 2 * pi() / 3)) AS l2,
       q + 2 * p * cos(phi + 2 * pi() / 3) AS l3
FROM e
"""

PCA_VARIANCE = f"""
SELECT 1 AS component, l1 AS eigenvalue, l1 / (l1 + l2 + l3) AS variance_ratio,
       l1 / (l1 + l2 + l3) AS cumulative_ratio FROM ({_PCA_EIGEN}) l
UNION ALL
SELECT 2, l2, l2 / (l1 + l2 + l3), (l1 + l2) / (l1 + l2 + l3) FROM ({_PCA_EIGEN}) l
"""

# Unit eigenvectors of the first two eigenvalues: the longest cross product of
# two rows of C - lI, normalized, signed so its largest-magnitude entry is positive.
_PCA_VECTORS = f"""
WITH lam AS (
  SELECT 1 AS component, l1 AS l, a11, a22, a33, a12, a13, a23 FROM ({_PCA_EIGEN}) x
  UNION ALL
  SELECT 2, l2, a11, a22, a33, a12, a13, a23 FROM ({_PCA_EIGEN}) x),
rows_ AS (
  SELECT component, a11 - l AS r11, a12 AS r12, a13 AS r13,
         a12 AS r21, a22 - l AS r22, a23 AS r23,
         a13 AS r31, a23 AS r32, a33 - l AS r33 FROM lam),
cand AS (
  SELECT component,
         [r12 * r23 - r13 * r22, r13 * r21 - r11 * r23, r11 * r22 - r12 * r21] AS c1,
         [r12 * r33 - r13 * r32, r13 * r31 - r11 * r33, r11 * r32 - r12 * r31] AS c2,
         [r22 * r33 - r23 * r32, r23 * r31 - r21 * r33, r21 * r32 - r22 * r31] AS c3
  FROM rows_),
best AS (
  SELECT component,
         CASE WHEN list_dot_product(c1, c1) >= list_dot_product(c2, c2)
                   AND list_dot_product(c1, c1) >= list_dot_product(c3, c3) THEN c1
              WHEN list_dot_product(c2, c2) >= list_dot_product(c3, c3) THEN c2
              ELSE c3 END AS v
  FROM cand),
unit AS (
  SELECT component, [v[1] / sqrt(list_dot_product(v, v)), v[2] / sqrt(list_dot_product(v, v)),
                     v[3] / sqrt(list_dot_product(v, v))] AS u
  FROM best)
SELECT component,
       CASE WHEN u[list_position([abs(u[1]), abs(u[2]), abs(u[3])],
                                 greatest(abs(u[1]), abs(u[2]), abs(u[3])))] < 0
            THEN [-u[1], -u[2], -u[3]] ELSE u END AS w
FROM unit
"""

PCA_LOADINGS = f"""
SELECT component, feature, w[i] AS loading
FROM ({_PCA_VECTORS}) v,
     (VALUES (1, 'active_span_days'), (2, 'utilization_pct'), (3, 'start_day_offset')) f(i, feature)
"""

PCA_SCORES = f"""
SELECT z.node_id,
       z.z_span * a.w[1] + z.z_util * a.w[2] + z.z_start * a.w[3] AS pc1,
       z.z_span * b.w[1] + z.z_util * b.w[2] + z.z_start * b.w[3] AS pc2
FROM ({STANDARDIZE_FEATURES}) z,
     (SELECT w FROM ({_PCA_VECTORS}) v WHERE component = 1) a,
     (SELECT w FROM ({_PCA_VECTORS}) v WHERE component = 2) b
"""

BIPLOT_DATA = f"""
WITH s AS (SELECT 0.8 * max(greatest(abs(pc1), abs(pc2))) AS scale FROM ({PCA_SCORES}) x),
lo AS ({PCA_LOADINGS})
SELECT a.feature, a.loading AS loading1, b.loading AS loading2, s.scale,
       a.loading * s.scale AS arrow_x, b.loading * s.scale AS arrow_y
FROM lo a JOIN lo b ON a.feature = b.feature AND a.component = 1 AND b.component = 2, s
"""


def _profile_csv_kinds() -> str:
    def f(i: int) -> str:
        return f"trim(fl[{i}], ' ')"

    def opt_ok(x: str) -> str:
        return f"({x} IN ('', 'NaN') OR {_finite(x)})"

    def opt_val(x: str) -> str:
        return f"CASE WHEN {x} NOT IN ('', 'NaN') AND {_finite(x)} THEN try_cast({x} AS DOUBLE) END"

    return f"""
SELECT file_name, line_no, line,
       {_int_token(f(1))} AS node_id,
       {opt_val(f(2))} AS avg_hours_per_day,
       {opt_val(f(3))} AS active_span_days,
       {_int_token(f(4))} AS start_epoch,
       {_int_token(f(5))} AS end_epoch,
       CASE WHEN regexp_matches(text, '{_BLANK}') THEN 'blank'
            WHEN text = '{PROFILE_HEADER_TEXT}' THEN 'header'
            WHEN len(fl) <> 5 THEN 'field_count'
            WHEN {_int_token(f(1))} IS NULL THEN 'bad_id'
            WHEN NOT {opt_ok(f(2))} THEN 'bad_hours'
            WHEN NOT {opt_ok(f(3))} THEN 'bad_days'
            WHEN {_int_token(f(4))} IS NULL THEN 'bad_start'
            WHEN {_int_token(f(5))} IS NULL THEN 'bad_end'
            ELSE 'data' END AS kind
FROM (SELECT *, string_split(text, ',') AS fl
      FROM (SELECT file_name, line_no, line,
                   CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                        ELSE line END AS text
            FROM profile_lines) l) s
"""


PROFILE_KINDS = _profile_csv_kinds()

READ_PROFILE_CSV = f"""
SELECT node_id, avg_hours_per_day, active_span_days, start_epoch, end_epoch
FROM ({PROFILE_KINDS}) k WHERE kind = 'data'
"""

QUARANTINE_PROFILE_LINES = f"""
SELECT file_name, line_no, line, kind AS reason
FROM ({PROFILE_KINDS}) k WHERE kind NOT IN ('blank', 'header', 'data')
"""

FLEET_STATISTICS_JOB = f"""
SELECT node_id, avg_hours_per_day, active_span_days, start_epoch, end_epoch,
       avg_hours_per_day / 24 * 100 AS utilization_pct, lifespan_quartile,
       (start_epoch - min(start_epoch) OVER ()) / 86400 AS start_day_offset
FROM ({_labelled(READ_PROFILE_CSV)}) l
"""

WRITE_PROFILE_CSV = f"""
SELECT node_id || ',' || printf('%.4f', avg_hours_per_day) || ',' ||
       printf('%.2f', active_span_days) || ',' || start_epoch || ',' || end_epoch AS line
FROM ({EVENT_PROFILE}) p
"""

WRITE_TOTALS_TSV = f"SELECT node_id || chr(9) || total_uptime_s AS line FROM ({TOTAL_UPTIME}) t"

PROFILE_CSV_ROUNDTRIP = EVENT_PROFILE

TOTALS_TSV_ROUNDTRIP = TOTAL_UPTIME

LATE_ARRIVAL_AUDIT = """
SELECT source_file, count(*) AS n_rows, count(end_time) AS n_closed,
       count(*) FILTER (WHERE epoch(received_at) - end_time > 1 * 86400) AS n_late_1d,
       count(*) FILTER (WHERE epoch(received_at) - end_time > 7 * 86400) AS n_late_7d,
       count(*) FILTER (WHERE epoch(received_at) - end_time > 30 * 86400) AS n_late_30d,
       max(epoch(received_at) - end_time) / 86400 AS max_lag_days
FROM trace_events GROUP BY source_file
"""

MACHINE_ROW_SHARE = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, node_id) AS INTEGER) AS rank,
       node_id, n_rows, n_rows / (SELECT count(*) FROM trace_events) AS share
FROM (SELECT node_id, count(*) AS n_rows FROM trace_events
      WHERE node_id IS NOT NULL GROUP BY node_id) m
ORDER BY n_rows DESC, node_id LIMIT 20
"""

# Seconds of each (machine, day) covered by at least one positive interval:
# every interval is cut at day boundaries and each day is swept in start order.
DAY_COVERAGE = f"""
SELECT node_id, bucket,
       sum(greatest(e - greatest(s, coalesce(reach, s)), 0)) AS covered
FROM (SELECT node_id, bucket, s, e,
             max(e) OVER (PARTITION BY node_id, bucket ORDER BY s, e
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM (SELECT node_id, b AS bucket,
                   greatest(start_s, b * 86400) AS s, least(end_s, (b + 1) * 86400) AS e
            FROM ({EVENT_INTERVALS}) iv,
                 generate_series(CAST(floor(start_s / 86400) AS BIGINT),
                                 CAST(floor((end_s - 1) / 86400) AS BIGINT)) g(b)
            WHERE end_s > start_s) pieces) swept
GROUP BY node_id, bucket
"""

OVERLAP_FREE_UPTIME = f"""
SELECT s.node_id, s.uptime_s, coalesce(m.merged, 0) AS merged_uptime_s,
       s.uptime_s - coalesce(m.merged, 0) AS overlap_s,
       CASE WHEN s.span_s > 0 THEN
            CAST((CAST(coalesce(m.merged, 0) AS HUGEINT) * 480000 + s.span_s)
                 // (2 * CAST(s.span_s AS HUGEINT)) AS DOUBLE) / 10000 END AS merged_hours_per_day
FROM ({_machine_stats(EVENT_INTERVALS)}) s
LEFT JOIN (SELECT node_id, CAST(sum(covered) AS BIGINT) AS merged
           FROM ({DAY_COVERAGE}) c GROUP BY node_id) m USING (node_id)
"""

DAILY_ACTIVE_FLEET = f"""
SELECT DATE '1970-01-01' + CAST(bucket AS INTEGER) AS day,
       count(*) AS machines, sum(covered) / 3600.0 AS active_hours
FROM ({DAY_COVERAGE}) c WHERE covered > 0 GROUP BY bucket
"""

# Idle time per machine from one sweep over its whole positive intervals in
# start order: each interval adds what lies beyond the furthest end so far,
# and a start beyond that end opens an idle gap.
IDLE_SPELLS = f"""
WITH o AS (
  SELECT node_id, start_s, end_s,
         max(end_s) OVER (PARTITION BY node_id ORDER BY start_s, end_s
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM ({EVENT_INTERVALS}) iv WHERE end_s > start_s)
SELECT node_id,
       max(end_s) - min(start_s) AS covered_span_s,
       CAST(sum(greatest(end_s - greatest(start_s, coalesce(reach, start_s)), 0)) AS BIGINT)
         AS merged_uptime_s,
       max(end_s) - min(start_s)
         - CAST(sum(greatest(end_s - greatest(start_s, coalesce(reach, start_s)), 0)) AS BIGINT)
         AS idle_s,
       coalesce(max(greatest(start_s - reach, 0)), 0) AS longest_idle_s
FROM o GROUP BY node_id
"""

# Files whose numbered lines are an exact copy of another file's, with the
# copy's original: the unmarked file of the group, else the smallest name.
RESENT_TRACE_FILES = f"""
WITH per_file AS (
  SELECT file_name, count(*) AS n_lines,
         count(*) FILTER (WHERE reason IS NULL AND event_type = '1') AS n_active_lines,
         md5(string_agg(CAST(line_no AS VARCHAR) || chr(10) || line, chr(0) ORDER BY line_no))
           AS content
  FROM ({TRACE_CLASSIFIED}) c GROUP BY file_name),
originals AS (
  SELECT content, n_lines,
         arg_min(file_name, (contains(file_name, '.resent-'), file_name)) AS original_file,
         count(*) AS copies
  FROM per_file GROUP BY content, n_lines)
SELECT f.file_name, o.original_file, f.n_lines, f.n_active_lines
FROM per_file f JOIN originals o USING (content, n_lines)
WHERE o.copies > 1 AND f.file_name <> o.original_file
"""

COLLECTOR_LAG_TREND = """
SELECT collector, month, count(*) AS n_rows,
       quantile_cont(delay_s, 0.5) AS median_delay_s, quantile_cont(delay_s, 0.95) AS p95_delay_s
FROM (SELECT nullif(regexp_extract(source_file, '(?:^|/)(collector-[0-9]+)/', 1), '') AS collector,
             strftime(received_at, '%Y-%m') AS month,
             floor(epoch(received_at)) - trunc(end_time) AS delay_s
      FROM trace_events WHERE end_time IS NOT NULL) d
GROUP BY collector, month
"""

# Every interval is cut at whole hours here; the Spark query never cuts one.
WEEKLY_AVAILABILITY = f"""
SELECT CAST(slot // 24 + 1 AS INTEGER) AS weekday, CAST(slot % 24 AS INTEGER) AS hour, active_s,
       CASE WHEN sum(active_s) OVER () > 0 THEN active_s / sum(active_s) OVER () END AS share
FROM (SELECT slot, CAST(coalesce(sum(least(end_s, (h + 1) * 3600) - greatest(start_s, h * 3600)), 0) AS BIGINT) AS active_s
      FROM range(168) slots(slot)
      LEFT JOIN (SELECT start_s, end_s, unnest(range(start_s // 3600, (end_s - 1) // 3600 + 1)) AS h
                 FROM ({EVENT_INTERVALS}) i WHERE start_s > 0 AND end_s > start_s) p
             ON (h + 72) % 168 = slot
      GROUP BY slot) s
"""

SESSION_SURVIVAL = """
WITH sessions AS (
    SELECT CAST(floor((CASE WHEN end_time IS NULL THEN floor(epoch(received_at)) ELSE trunc(end_time) END
                       - trunc(start_time)) / 3600) AS BIGINT) AS hours,
           end_time IS NOT NULL AS ended
    FROM trace_events WHERE event_type = '1' AND node_id IS NOT NULL AND start_time > 0),
per_hour AS (
    SELECT hours, count(*) AS n, count(*) FILTER (WHERE ended) AS n_ended
    FROM sessions WHERE hours >= 0 GROUP BY hours),
steps AS (
    SELECT hours, CAST(sum(n) OVER (ORDER BY hours DESC) AS BIGINT) AS n_at_risk, n_ended FROM per_hour)
SELECT hours, n_at_risk, n_ended, product(1 - n_ended / n_at_risk) OVER (ORDER BY hours) AS survival
FROM steps WHERE n_ended > 0
"""

# Queries whose result the SQL above states, by query name.
BY_QUERY: dict[str, str] = {
    "active_intervals": ACTIVE_INTERVALS,
    "total_uptime": TOTAL_UPTIME,
    "clamped_uptime": CLAMPED_UPTIME,
    "observation_window": OBSERVATION_WINDOW,
    "activity_profile": ACTIVITY_PROFILE,
    "qualifying_machines": QUALIFYING_MACHINES,
    "threshold_funnel": THRESHOLD_FUNNEL,
    "overcounted_machines": OVERCOUNTED_MACHINES,
    "uptime_sign_audit": UPTIME_SIGN_AUDIT,
    "event_type_audit": EVENT_TYPE_AUDIT,
    "source_file_quality": SOURCE_FILE_QUALITY,
    "repeated_event_ids": REPEATED_EVENT_IDS,
    "read_trace_lines": READ_TRACE_LINES,
    "parse_trace": PARSE_TRACE,
    "quarantine_trace_lines": QUARANTINE_TRACE_LINES,
    "validate_trace_files": VALIDATE_TRACE_FILES,
    "text_total_uptime": TEXT_TOTAL_UPTIME,
    "activity_profile_job": ACTIVITY_PROFILE_JOB,
    "qualifying_machines_job": QUALIFYING_MACHINES_JOB,
    "with_utilization": WITH_UTILIZATION,
    "with_start_offset": WITH_START_OFFSET,
    "lifespan_quartile": LIFESPAN_QUARTILE,
    "enriched_profile": ENRICHED_PROFILE,
    "fleet_count": FLEET_COUNT,
    "top_utilization": TOP_UTILIZATION,
    "top_daily_hours": TOP_DAILY_HOURS,
    "qualifying_top_daily_hours": QUALIFYING_TOP_DAILY_HOURS,
    "profile_preview": PROFILE_PREVIEW,
    "median_utilization": MEDIAN_UTILIZATION,
    "stream_total_uptime": TOTAL_UPTIME,
    "stream_activity_profile": ACTIVITY_PROFILE,
    "stream_qualifying_machines": QUALIFYING_MACHINES,
    "fleet_statistics_job": FLEET_STATISTICS_JOB,
    "overlap_free_uptime": OVERLAP_FREE_UPTIME,
    "resent_trace_files": RESENT_TRACE_FILES,
    "idle_spells": IDLE_SPELLS,
    "daily_active_fleet": DAILY_ACTIVE_FLEET,
    "late_arrival_audit": LATE_ARRIVAL_AUDIT,
    "machine_row_share": MACHINE_ROW_SHARE,
    "collector_lag_trend": COLLECTOR_LAG_TREND,
    "weekly_availability": WEEKLY_AVAILABILITY,
    "session_survival": SESSION_SURVIVAL,
}
