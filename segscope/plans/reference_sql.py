"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

Each ``*_SQL`` constant states, over views named like the stored tables, what
one job returns.  The SQL spells every rule out plainly (latest delivery,
lower quantiles by rank, explicit NULL handling for division and logs) so that
it can be read as the specification the Spark code is compared against.  The
column lists come from :mod:`segscope.spec`, so the text is generated once at
import.
"""

from __future__ import annotations

from segscope.spec import (
    DASHBOARD_LABELS,
    DASHBOARD_METRICS,
    DASHBOARD_SHARES,
    GENRES,
    HABIT_FEATURES,
    LOG_COLUMNS,
    NUMERIC_PROFILE_COLUMNS,
    PROFILE_COLUMNS,
    PROFILE_REPORT_METRICS,
    RESCALE_COLUMNS,
    SHARE_COLUMNS,
)

G = "marketplace_id, period_end"
K = "marketplace_id, period_end, customer_id"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


def _is_float(c: str) -> bool:
    return c not in ("customer_id", "encrypted_customer_id", "titles_viewed", "distinct_streaming_days")


_SHARES = ",\n    ".join(f"100 * {c} / nullif(minutes_viewed, 0) AS {c}" for c in SHARE_COLUMNS)
_LOGS = ",\n    ".join(
    f"CASE WHEN {c} + 0.001 > 0 THEN ln({c} + 0.001) WHEN isnan({c} + 0.001) THEN {c} + 0.001 END AS {c}"
    for c in LOG_COLUMNS
)
_RANGES = ",\n    ".join(
    f"min({c}) FILTER (WHERE is_high_streamer = 1 AND NOT isnan({c})) AS {c}__lo, "
    f"max({c}) FILTER (WHERE is_high_streamer = 1 AND NOT isnan({c})) AS {c}__hi"
    for c in RESCALE_COLUMNS
)
_RESCALED = ",\n    ".join(
    f"CASE WHEN {_missing('l.' + c)} THEN l.{c} WHEN r.{c}__hi = r.{c}__lo THEN 100.0 "
    f"ELSE (l.{c} - r.{c}__hi) / (r.{c}__hi - r.{c}__lo) * 100.0 + 100.0 END AS {c}"
    for c in RESCALE_COLUMNS
)
_INCOMPLETE = " OR ".join(
    _missing(c) if _is_float(c) else f"{c} IS NULL" for c in PROFILE_COLUMNS + ("days_active_rate",)
)

# Current profiles: latest delivery per key, conflicting keys left out.
CURRENT_CTE = f"""
keyed AS (SELECT * FROM viewer_profiles WHERE customer_id IS NOT NULL),
latest AS (
  SELECT * FROM keyed
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY {K})),
clean_keys AS (
  SELECT {K} FROM latest GROUP BY {K} HAVING count(DISTINCT latest) = 1),
current AS (
  SELECT DISTINCT * REPLACE (upper(trim(country_code)) AS country_code)
  FROM latest WHERE ({K}) IN (SELECT ({K}) FROM clean_keys))"""

# Feature preparation, step by step.
PREPARED_CTE = f"""{CURRENT_CTE},
rated AS (
  SELECT *, distinct_streaming_days / nullif(days_since_first_stream, 0) AS days_active_rate
  FROM current),
stats AS (
  SELECT {G},
    avg(avg_ratings) FILTER (WHERE NOT isnan(avg_ratings)) AS rating_mean,
    quantile_disc(minutes_viewed, 0.5) FILTER (WHERE NOT isnan(minutes_viewed)) AS median_minutes,
    quantile_disc(titles_viewed, 0.5) AS median_titles
  FROM rated GROUP BY {G}),
imputed AS (
  SELECT r.* REPLACE (
      CASE WHEN {_missing('r.avg_awards')} THEN 0 ELSE r.avg_awards END AS avg_awards,
      CASE WHEN {_missing('r.freq_ratings')} THEN 0 ELSE r.freq_ratings END AS freq_ratings,
      CASE WHEN {_missing('r.avg_ratings')} THEN s.rating_mean ELSE r.avg_ratings END AS avg_ratings),
    s.median_minutes, s.median_titles
  FROM rated r JOIN stats s USING ({G})),
flagged AS (
  SELECT * EXCLUDE (median_minutes, median_titles),
    CASE WHEN {_missing('minutes_viewed')} THEN NULL
         WHEN minutes_viewed >= median_minutes AND titles_viewed >= median_titles THEN 1
         ELSE 0 END AS is_high_streamer
  FROM imputed WHERE minutes_per_day < 600 AND titles_viewed < 1000),
shared AS (
  SELECT * REPLACE (
    {_SHARES})
  FROM flagged WHERE is_high_streamer IS NOT NULL),
logged AS (
  SELECT * REPLACE (
    {_LOGS})
  FROM shared),
ranges AS (
  SELECT {G},
    {_RANGES}
  FROM logged GROUP BY {G}),
scaled AS (
  SELECT l.* REPLACE (
    {_RESCALED})
  FROM logged l JOIN ranges r USING ({G})),
prepared AS (SELECT * FROM scaled WHERE NOT ({_INCOMPLETE}))"""


def _distance(features) -> str:
    return "sqrt(" + " + ".join(f"(p.{f} - c.{f}) * (p.{f} - c.{f})" for f in features) + ")"


def _scores_cte(axis: str, table: str, features) -> str:
    return f"""
{axis}_dist AS (
  SELECT p.marketplace_id, p.period_end, p.customer_id, p.country_code, p.is_high_streamer,
    c.cluster_id, {_distance(features)} AS distance
  FROM prepared p JOIN {table} c USING (marketplace_id)),
{axis}_w AS (
  SELECT *,
    count(*) FILTER (WHERE distance = 0) OVER (PARTITION BY {K}) AS zeros,
    sum(1.0 / nullif(distance, 0)) OVER (PARTITION BY {K}) AS total,
    row_number() OVER (PARTITION BY {K} ORDER BY distance, cluster_id) AS rn
  FROM {axis}_dist),
{axis}_scores AS (
  SELECT *, CASE WHEN zeros > 0 THEN CASE WHEN distance = 0 THEN 1.0 / zeros ELSE 0.0 END
                 ELSE (1.0 / distance) / total END AS probability
  FROM {axis}_w)"""


SCORES_CTE = f"""{PREPARED_CTE},{_scores_cte('genre', 'genre_centroids', GENRES)},{_scores_cte('habit', 'habit_centroids', HABIT_FEATURES)},
assigned AS (
  SELECT g.marketplace_id, g.period_end, g.customer_id, g.country_code, g.is_high_streamer,
    g.cluster_id AS segment_genre_id, g.probability AS genre_probability,
    h.cluster_id AS segment_habit_id, h.probability AS habit_probability
  FROM genre_scores g JOIN habit_scores h USING ({K})
  WHERE g.rn = 1 AND h.rn = 1)"""

INGEST_PROFILES_SQL = f"WITH {CURRENT_CTE}\nSELECT * FROM current"

INGEST_TITLE_VIEWS_SQL = """
SELECT customer_id, content_type, tconst, gti, title, seconds_viewed, marketplace_id, period_end,
  min(loaded_at) AS loaded_at
FROM title_views WHERE customer_id IS NOT NULL
GROUP BY ALL"""

SNAPSHOT_SLICE_SQL = """
SELECT * FROM viewer_profiles WHERE marketplace_id = 7 AND period_end = DATE '2025-06-30'"""

DROP_NULL_KEYS_SQL = f"""
SELECT {G}, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS rows_without_key,
  count(customer_id) AS rows_kept
FROM viewer_profiles GROUP BY {G}"""

ACTIVE_DAY_RATE_SQL = f"""WITH {CURRENT_CTE}
SELECT {K}, distinct_streaming_days / nullif(days_since_first_stream, 0) AS days_active_rate
FROM current"""

IMPUTE_RATINGS_SQL = f"""WITH {CURRENT_CTE},
m AS (SELECT {G}, avg(avg_ratings) FILTER (WHERE NOT isnan(avg_ratings)) AS mean_r FROM current GROUP BY {G})
SELECT {K},
  CASE WHEN {_missing('avg_awards')} THEN 0 ELSE avg_awards END AS avg_awards,
  CASE WHEN {_missing('avg_ratings')} THEN mean_r ELSE avg_ratings END AS avg_ratings,
  CASE WHEN {_missing('freq_ratings')} THEN 0 ELSE freq_ratings END AS freq_ratings
FROM current JOIN m USING ({G})"""

DROP_OUTLIERS_SQL = f"""WITH {CURRENT_CTE}
SELECT {K}, minutes_per_day, titles_viewed FROM current
WHERE minutes_per_day < 600 AND titles_viewed < 1000"""

FLAG_COHORT_SQL = f"""WITH {PREPARED_CTE}
SELECT {K}, is_high_streamer FROM flagged"""

SHARE_OF_MINUTES_SQL = f"""WITH {CURRENT_CTE}
SELECT {K}, {", ".join(f"100 * {c} / nullif(minutes_viewed, 0) AS {c}" for c in SHARE_COLUMNS)}
FROM current WHERE minutes_per_day < 600 AND titles_viewed < 1000"""

LOG_FEATURES_SQL = f"""WITH {CURRENT_CTE},
kept AS (
  SELECT * REPLACE (CASE WHEN {_missing('freq_ratings')} THEN 0 ELSE freq_ratings END AS freq_ratings),
    distinct_streaming_days / nullif(days_since_first_stream, 0) AS days_active_rate
  FROM current WHERE minutes_per_day < 600 AND titles_viewed < 1000)
SELECT {K}, {", ".join(
    f"CASE WHEN {c} + 0.001 > 0 THEN ln({c} + 0.001) WHEN isnan({c} + 0.001) THEN {c} + 0.001 END AS log_{c}"
    for c in LOG_COLUMNS)}
FROM kept"""

RESCALE_FEATURES_SQL = f"""WITH {PREPARED_CTE}
SELECT {K}, is_high_streamer, {", ".join(RESCALE_COLUMNS)} FROM scaled"""

DROP_INCOMPLETE_REPORT_SQL = f"""WITH {PREPARED_CTE}
SELECT {G}, is_high_streamer, count(*) AS rows_in,
  count(*) FILTER (WHERE {_INCOMPLETE}) AS rows_dropped,
  count(*) FILTER (WHERE NOT ({_INCOMPLETE})) AS rows_out
FROM scaled GROUP BY ALL"""

PREPARE_GENRE_FEATURES_SQL = f"""WITH {PREPARED_CTE}
SELECT {K}, is_high_streamer, {", ".join(GENRES)} FROM prepared"""

PREPARE_HABIT_FEATURES_SQL = f"""WITH {PREPARED_CTE}
SELECT {K}, is_high_streamer, {", ".join(HABIT_FEATURES)} FROM prepared"""

PROFILE_COLUMN_STATS_SQL = f"""WITH {CURRENT_CTE},
long AS (
  {" UNION ALL ".join(
      f"SELECT {G}, '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM current" for c in NUMERIC_PROFILE_COLUMNS)})
SELECT {G}, column_name, count(v) FILTER (WHERE NOT isnan(v)) AS n,
  avg(v) FILTER (WHERE NOT isnan(v)) AS mean, min(v) FILTER (WHERE NOT isnan(v)) AS min,
  max(v) FILTER (WHERE NOT isnan(v)) AS max
FROM long GROUP BY ALL"""

PROFILE_MEDIANS_SQL = f"""WITH {CURRENT_CTE}
SELECT {G},
  count(minutes_viewed) FILTER (WHERE NOT isnan(minutes_viewed)) AS n_minutes,
  quantile_disc(minutes_viewed, 0.5) FILTER (WHERE NOT isnan(minutes_viewed)) AS median_minutes,
  count(titles_viewed) AS n_titles,
  quantile_disc(titles_viewed, 0.5) AS median_titles
FROM current GROUP BY {G}"""

SCORE_CUSTOMERS_SQL = f"""WITH {SCORES_CTE}
SELECT marketplace_id, country_code, customer_id, segment_habit_id, segment_genre_id,
  is_high_streamer, CAST(period_end - INTERVAL 3 YEAR + INTERVAL 1 DAY AS DATE) AS profile_begin,
  period_end AS profile_end
FROM assigned"""

CENTROID_DISTANCES_SQL = f"""WITH {SCORES_CTE}
SELECT {K}, 'genre' AS axis, cluster_id, distance FROM genre_scores
UNION ALL SELECT {K}, 'habit', cluster_id, distance FROM habit_scores"""

SEGMENT_SCORES_SQL = f"""WITH {SCORES_CTE}
SELECT {K}, 'genre' AS axis, cluster_id, is_high_streamer, distance, probability FROM genre_scores
UNION ALL SELECT {K}, 'habit', cluster_id, is_high_streamer, distance, probability FROM habit_scores"""

NEAREST_SEGMENT_SQL = f"""WITH {SCORES_CTE}
SELECT {K}, 'genre' AS axis, cluster_id AS segment_id, is_high_streamer, distance, probability
FROM genre_scores WHERE rn = 1
UNION ALL
SELECT {K}, 'habit', cluster_id, is_high_streamer, distance, probability FROM habit_scores WHERE rn = 1"""

MEMBERSHIP_LINK_VARIANTS_SQL = f"""WITH {PREPARED_CTE},{_scores_cte('genre', 'genre_centroids', GENRES)},
links AS (
  SELECT *,
    sum(1.0 / nullif(distance * distance, 0)) OVER (PARTITION BY {K}) AS total_sq,
    sum(1.0 / nullif(sqrt(distance), 0)) OVER (PARTITION BY {K}) AS total_sqrt
  FROM genre_scores)
SELECT {K}, cluster_id, distance, probability AS p_inverse,
  CASE WHEN zeros > 0 THEN CASE WHEN distance = 0 THEN 1.0 / zeros ELSE 0.0 END
       ELSE (1.0 / (distance * distance)) / total_sq END AS p_inverse_square,
  CASE WHEN zeros > 0 THEN CASE WHEN distance = 0 THEN 1.0 / zeros ELSE 0.0 END
       ELSE (1.0 / sqrt(distance)) / total_sqrt END AS p_inverse_sqrt
FROM links"""

SEGMENT_SIZES_SQL = f"""WITH {SCORES_CTE},
long AS (
  SELECT {K}, 'genre' AS axis, segment_genre_id AS segment_id FROM assigned
  UNION ALL SELECT {K}, 'habit', segment_habit_id FROM assigned),
totals AS (SELECT {G}, count(*) AS n FROM assigned GROUP BY {G})
SELECT {G}, axis, segment_id, count(DISTINCT customer_id) AS customers,
  count(DISTINCT customer_id) / any_value(n) AS fraction
FROM long JOIN totals USING ({G}) GROUP BY {G}, axis, segment_id"""

ATTACH_PROBABILITY_SQL = f"""WITH {SCORES_CTE}
SELECT {K}, segment_genre_id, genre_probability, segment_habit_id, habit_probability FROM assigned"""

# Own-segment probability per customer and axis, rounded to 9 places.
OWN_P_CTE = f"""{SCORES_CTE},
own AS (
  SELECT {K}, 'genre' AS axis, segment_genre_id AS segment_id, is_high_streamer,
    round(genre_probability, 9) AS p FROM assigned
  UNION ALL
  SELECT {K}, 'habit', segment_habit_id, is_high_streamer, round(habit_probability, 9) FROM assigned),
quart AS (
  SELECT {G}, axis, segment_id, is_high_streamer, count(*) AS customers,
    min(p) AS p_min, quantile_disc(p, 0.25) AS q1, quantile_disc(p, 0.5) AS q2,
    quantile_disc(p, 0.75) AS q3, max(p) AS p_max
  FROM own GROUP BY ALL),
bucketed AS (
  SELECT o.*, q.q1, q.q2, q.q3,
    CASE WHEN o.p < q.q1 THEN 1 WHEN o.p <= q.q2 THEN 2 WHEN o.p <= q.q3 THEN 3 ELSE 4 END AS quartile
  FROM own o JOIN quart q USING ({G}, axis, segment_id, is_high_streamer))"""

FIVE_NUMBER_SUMMARY_SQL = f"WITH {OWN_P_CTE}\nSELECT * FROM quart"

TYPICALITY_QUARTILE_SQL = f"""WITH {OWN_P_CTE}
SELECT {K}, axis, segment_id, is_high_streamer, p, q1, q2, q3, quartile FROM bucketed"""

QUARTILE_REPORT_CTE = f"""{OWN_P_CTE},
snapshot AS (
  SELECT a.marketplace_id, a.country_code, a.customer_id, a.segment_genre_id, a.segment_habit_id,
    a.is_high_streamer, g.quartile AS genre_prototypical_quartile,
    h.quartile AS habit_prototypical_quartile, a.period_end
  FROM assigned a
  JOIN bucketed g ON g.axis = 'genre' AND g.marketplace_id = a.marketplace_id
    AND g.period_end = a.period_end AND g.customer_id = a.customer_id
  JOIN bucketed h ON h.axis = 'habit' AND h.marketplace_id = a.marketplace_id
    AND h.period_end = a.period_end AND h.customer_id = a.customer_id)"""

QUARTILE_REPORT_SQL = f"WITH {QUARTILE_REPORT_CTE}\nSELECT * FROM snapshot"

LABEL_SNAPSHOT_SINGLE_FILE_SQL = f"""WITH {QUARTILE_REPORT_CTE}
SELECT * FROM snapshot WHERE marketplace_id = 7 AND period_end = DATE '2025-06-30'"""

SEGMENT_REFRESH_SQL = LABEL_SNAPSHOT_SINGLE_FILE_SQL

LABEL_HISTORY_UPSERT_SQL = f"""WITH {QUARTILE_REPORT_CTE},
base AS (SELECT DISTINCT * FROM label_history)
SELECT * FROM base WHERE ({G}) NOT IN (SELECT DISTINCT ({G}) FROM snapshot)
UNION ALL SELECT * FROM snapshot"""

_REPORT_METRICS = ",\n    ".join(
    [
        "p.minutes_viewed AS minutes_viewed",
        "p.titles_viewed AS titles_viewed",
        "p.distinct_streaming_days / nullif(p.days_since_first_stream, 0) AS days_active_rate",
    ]
    + [f"p.{c} / nullif(p.minutes_viewed, 0) AS {c}" for c in SHARE_COLUMNS]
)

SEGMENT_PROFILE_ROLLUP_SQL = f"""WITH {QUARTILE_REPORT_CTE},
joined AS (
  SELECT s.marketplace_id, s.period_end, s.segment_genre_id, s.segment_habit_id, s.is_high_streamer,
    s.genre_prototypical_quartile, s.habit_prototypical_quartile,
    {_REPORT_METRICS}
  FROM snapshot s LEFT JOIN current p USING ({K})),
axes AS (
  SELECT 'genre' AS axis, segment_genre_id AS segment_id, genre_prototypical_quartile AS quartile, *
  FROM joined
  UNION ALL
  SELECT 'habit', segment_habit_id, habit_prototypical_quartile, * FROM joined),
long AS (
  {" UNION ALL ".join(
      f"SELECT {G}, axis, segment_id, is_high_streamer, quartile, '{m}' AS metric, CAST({m} AS DOUBLE) AS v FROM axes"
      for m in PROFILE_REPORT_METRICS)})
SELECT {G}, axis,
  CAST(CASE grouping(segment_id, is_high_streamer, quartile) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
       AS INTEGER) AS grouping_level,
  segment_id, is_high_streamer, quartile, metric, avg(v) FILTER (WHERE NOT isnan(v)) AS mean
FROM long
GROUP BY GROUPING SETS (
  ({G}, axis, metric, segment_id, is_high_streamer, quartile),
  ({G}, axis, metric, segment_id, is_high_streamer),
  ({G}, axis, metric, segment_id),
  ({G}, axis, metric))"""

_DASH_METRICS = ",\n    ".join(
    [
        "p.minutes_viewed AS minutes_viewed",
        "CAST(p.titles_viewed AS DOUBLE) AS titles_viewed",
        "p.distinct_streaming_days / nullif(p.days_since_first_stream, 0) AS days_active_rate",
    ]
    + [f"p.{c} / nullif(p.minutes_viewed, 0) AS {c}" for c in DASHBOARD_SHARES]
)

DASHBOARD_LONG_CTE = f"""{SCORES_CTE},
metrics AS (
  SELECT a.marketplace_id, a.period_end, a.segment_genre_id,
    {_DASH_METRICS}
  FROM assigned a LEFT JOIN current p USING ({K})),
long AS (
  {" UNION ALL ".join(
      f"SELECT {G}, segment_genre_id, '{m}' AS metric, {m} AS v FROM metrics" for m in DASHBOARD_METRICS)}),
present AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v))"""

SEGMENT_MEANS_SQL = f"""WITH {DASHBOARD_LONG_CTE}
SELECT {G}, segment_genre_id, metric, avg(v) FILTER (WHERE NOT isnan(v)) AS mean FROM long
GROUP BY ALL
UNION ALL
SELECT {G}, NULL, metric, avg(v) FILTER (WHERE NOT isnan(v)) FROM long GROUP BY ALL"""

SEGMENT_MEDIANS_SQL = f"""WITH {DASHBOARD_LONG_CTE},
keys AS (SELECT DISTINCT {G}, segment_genre_id, metric FROM long),
seg AS (SELECT {G}, segment_genre_id, metric, quantile_disc(v, 0.5) AS median FROM present GROUP BY ALL),
overall AS (SELECT {G}, metric, quantile_disc(v, 0.5) AS median FROM present GROUP BY ALL)
SELECT k.marketplace_id, k.period_end, k.segment_genre_id, k.metric, s.median
FROM keys k LEFT JOIN seg s USING ({G}, segment_genre_id, metric)
UNION ALL
SELECT k.marketplace_id, k.period_end, NULL, k.metric, o.median
FROM (SELECT DISTINCT {G}, metric FROM long) k LEFT JOIN overall o USING ({G}, metric)"""

NAME_SEGMENTS_SQL = f"""WITH {SCORES_CTE}
SELECT DISTINCT a.marketplace_id, a.segment_genre_id,
  coalesce(n.segment_easy_name, CAST(a.segment_genre_id AS VARCHAR)) AS segment_label
FROM assigned a LEFT JOIN segment_names n
  ON n.marketplace_id = a.marketplace_id AND n.segment_genre_id = a.segment_genre_id"""

_LABEL_CASE = "CASE " + " ".join(
    f"WHEN metric = '{m}' THEN '{label}'" for m, label in zip(DASHBOARD_METRICS, DASHBOARD_LABELS)
) + " END"

DASHBOARD_REPORT_SQL = f"""WITH {DASHBOARD_LONG_CTE},
country AS (SELECT DISTINCT {G}, country_code FROM assigned),
dash_stats AS (
  SELECT {G}, segment_genre_id, metric, 'Mean' AS statistic, avg(v) AS value FROM present GROUP BY ALL
  UNION ALL SELECT {G}, NULL, metric, 'Mean', avg(v) FROM present GROUP BY ALL
  UNION ALL SELECT {G}, segment_genre_id, metric, 'Median', quantile_disc(v, 0.5) FROM present GROUP BY ALL
  UNION ALL SELECT {G}, NULL, metric, 'Median', quantile_disc(v, 0.5) FROM present GROUP BY ALL)
SELECT c.country_code AS Country, s.statistic AS Statistic, {_LABEL_CASE} AS Category,
  strftime(s.period_end, '%Y%m%d') AS Date, s.value AS Value,
  CASE WHEN s.segment_genre_id IS NULL THEN 'Overall'
       ELSE coalesce(n.segment_easy_name, CAST(s.segment_genre_id AS VARCHAR)) END AS Segment
FROM dash_stats s JOIN country c USING ({G})
LEFT JOIN segment_names n ON n.marketplace_id = s.marketplace_id AND n.segment_genre_id = s.segment_genre_id"""

CENTROID_SEPARATION_SQL = f"""
WITH pairs AS (
  SELECT a.marketplace_id, 'genre' AS axis,
    sqrt({" + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in GENRES)}) AS d
  FROM genre_centroids a JOIN genre_centroids b
    ON a.marketplace_id = b.marketplace_id AND a.cluster_id < b.cluster_id
  UNION ALL
  SELECT a.marketplace_id, 'habit',
    sqrt({" + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in HABIT_FEATURES)})
  FROM habit_centroids a JOIN habit_centroids b
    ON a.marketplace_id = b.marketplace_id AND a.cluster_id < b.cluster_id)
SELECT marketplace_id, axis, count(*) AS pairs, min(d) AS min_distance, max(d) AS max_distance,
  avg(d) AS mean_distance
FROM pairs GROUP BY ALL"""

WITHIN_SS_SQL = f"""WITH {SCORES_CTE}
SELECT {G}, 'genre' AS axis, count(*) AS rows, sum(distance * distance) AS within_ss
FROM genre_scores WHERE rn = 1 GROUP BY ALL
UNION ALL
SELECT {G}, 'habit', count(*), sum(distance * distance) FROM habit_scores WHERE rn = 1 GROUP BY ALL"""

CLUSTER_SHARES_SQL = f"""WITH {SCORES_CTE},
near AS (
  SELECT {K}, 'genre' AS axis, cluster_id AS segment_id FROM genre_scores WHERE rn = 1
  UNION ALL SELECT {K}, 'habit', cluster_id FROM habit_scores WHERE rn = 1)
SELECT *, 100.0 * customers / sum(customers) OVER (PARTITION BY {G}, axis) AS percent
FROM (SELECT {G}, axis, segment_id, count(*) AS customers FROM near GROUP BY ALL)"""

# Label per snapshot, market, axis and customer: the smallest non-null segment id.
SNAPSHOT_LABELS_CTE = """
labels AS (
  SELECT period_end, marketplace_id, 'genre' AS axis, customer_id, min(segment_genre_id) AS segment
  FROM label_history WHERE segment_genre_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT period_end, marketplace_id, 'habit', customer_id, min(segment_habit_id)
  FROM label_history WHERE segment_habit_id IS NOT NULL GROUP BY ALL),
prev AS (SELECT * FROM labels WHERE period_end = DATE '2024-09-30'),
curr AS (SELECT * FROM labels WHERE period_end = DATE '2024-12-31'),
aligned AS (
  SELECT coalesce(p.marketplace_id, c.marketplace_id) AS marketplace_id,
    coalesce(p.axis, c.axis) AS axis, coalesce(p.customer_id, c.customer_id) AS customer_id,
    p.segment AS prev_segment, c.segment AS curr_segment, p.customer_id IS NOT NULL AS in_prev,
    c.customer_id IS NOT NULL AS in_curr
  FROM prev p FULL JOIN curr c
    ON p.marketplace_id = c.marketplace_id AND p.axis = c.axis AND p.customer_id = c.customer_id),
counts AS (
  SELECT marketplace_id, axis, prev_segment, curr_segment, count(DISTINCT customer_id) AS customers
  FROM aligned GROUP BY ALL)"""

SNAPSHOT_ALIGNMENT_SQL = f"""WITH {SNAPSHOT_LABELS_CTE}
SELECT marketplace_id, axis,
  count(*) FILTER (WHERE NOT in_prev) AS new,
  count(*) FILTER (WHERE NOT in_curr) AS churned,
  count(*) FILTER (WHERE in_prev AND in_curr AND prev_segment <> curr_segment) AS moved,
  count(*) FILTER (WHERE in_prev AND in_curr AND prev_segment = curr_segment) AS stayed
FROM aligned GROUP BY ALL"""

TRANSITION_COUNTS_SQL = f"WITH {SNAPSHOT_LABELS_CTE}\nSELECT * FROM counts"

TRANSITION_REPORT_SQL = f"""WITH {SNAPSHOT_LABELS_CTE}
SELECT *, customers / sum(customers) OVER (PARTITION BY marketplace_id, axis, prev_segment) AS probability
FROM counts"""

REFRESH_WINDOWS_SQL = """
WITH ends AS (
  SELECT DISTINCT period_end FROM viewer_profiles
  UNION SELECT DISTINCT period_end FROM label_history),
w AS (
  SELECT period_end, CAST(last_day(period_end - INTERVAL 3 MONTH) AS DATE) AS prev_period_end FROM ends)
SELECT period_end, CAST(period_end - INTERVAL 3 YEAR + INTERVAL 1 DAY AS DATE) AS period_start,
  CAST(prev_period_end - INTERVAL 3 YEAR + INTERVAL 1 DAY AS DATE) AS prev_period_start, prev_period_end
FROM w"""

VIEWS_LABELLED_CTE = f"""{SCORES_CTE},
views AS (
  SELECT DISTINCT customer_id, content_type, tconst, gti, title, seconds_viewed, marketplace_id, period_end
  FROM title_views WHERE customer_id IS NOT NULL),
labelled AS (
  SELECT v.*, a.segment_genre_id FROM views v JOIN assigned a USING ({K})),
stats_all AS (
  SELECT {G}, segment_genre_id, content_type, tconst, title, gti,
    sum(seconds_viewed) / 3600 AS hours_viewed, count(DISTINCT customer_id) AS customers_viewed
  FROM labelled GROUP BY ALL),
title_stats AS (SELECT * FROM stats_all WHERE customers_viewed > 1000),
ranked AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY {G}, segment_genre_id, content_type
      ORDER BY hours_viewed DESC, tconst NULLS FIRST, title NULLS FIRST, gti NULLS FIRST) AS INTEGER) AS rank_by_hours,
    CAST(row_number() OVER (PARTITION BY {G}, segment_genre_id, content_type
      ORDER BY customers_viewed DESC, tconst NULLS FIRST, title NULLS FIRST, gti NULLS FIRST) AS INTEGER)
      AS rank_by_customers
  FROM title_stats)"""

TITLE_STATS_SQL = f"WITH {VIEWS_LABELLED_CTE}\nSELECT * FROM title_stats"

TITLE_RANKS_SQL = f"WITH {VIEWS_LABELLED_CTE}\nSELECT * FROM ranked"

TOP_TITLES_REPORT_SQL = f"""WITH {VIEWS_LABELLED_CTE}
SELECT * FROM ranked WHERE rank_by_hours <= 100 OR rank_by_customers <= 100"""

VIEWER_LABEL_COVERAGE_SQL = f"""WITH {SCORES_CTE},
viewers AS (SELECT DISTINCT {K} FROM title_views WHERE customer_id IS NOT NULL),
groups AS (SELECT DISTINCT {G} FROM title_views)
SELECT g.marketplace_id, g.period_end,
  (SELECT count(*) FROM viewers v WHERE v.marketplace_id = g.marketplace_id AND v.period_end = g.period_end)
    AS viewers,
  (SELECT count(*) FROM viewers v JOIN assigned a USING ({K})
   WHERE v.marketplace_id = g.marketplace_id AND v.period_end = g.period_end) AS labelled,
  (SELECT count(*) FROM viewers v ANTI JOIN assigned a USING ({K})
   WHERE v.marketplace_id = g.marketplace_id AND v.period_end = g.period_end) AS unlabelled,
  (SELECT count(*) FROM assigned a ANTI JOIN viewers v USING ({K})
   WHERE a.marketplace_id = g.marketplace_id AND a.period_end = g.period_end) AS assigned_without_views
FROM groups g"""

# Versioned object store: distinct entries of the restore prefix.
RESTORE_ENTRIES_CTE = """
entries AS (
  SELECT DISTINCT * FROM object_versions
  WHERE bucket = 'seg-archive-east' AND starts_with(object_key, 'segments/labels/'))"""

RESTORE_PLAN_SQL = f"""WITH {RESTORE_ENTRIES_CTE}
SELECT DISTINCT bucket, object_key, version_id, last_modified, is_latest
FROM entries WHERE is_delete_marker"""

RESTORE_DELETED_SQL = f"""WITH {RESTORE_ENTRIES_CTE},
marked AS (
  SELECT bucket, object_key, count(DISTINCT version_id) AS markers_removed
  FROM entries WHERE is_delete_marker GROUP BY ALL),
live AS (
  SELECT bucket, object_key, version_id, last_modified, size_bytes FROM entries
  WHERE NOT is_delete_marker
  QUALIFY row_number() OVER (PARTITION BY bucket, object_key
                             ORDER BY last_modified DESC, version_id DESC) = 1)
SELECT m.bucket, m.object_key, m.markers_removed, l.version_id AS restored_version_id,
  l.last_modified AS restored_last_modified, l.size_bytes AS restored_size_bytes
FROM marked m LEFT JOIN live l USING (bucket, object_key)"""

OBJECT_CURRENT_STATE_SQL = """
WITH entries AS (SELECT DISTINCT * FROM object_versions),
cur AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY bucket, object_key
                             ORDER BY last_modified DESC, version_id DESC) = 1),
counts AS (
  SELECT bucket, object_key,
    count(DISTINCT version_id) FILTER (WHERE NOT is_delete_marker) AS versions,
    count(DISTINCT version_id) FILTER (WHERE is_delete_marker) AS markers
  FROM entries GROUP BY ALL)
SELECT c.bucket, c.object_key, c.is_delete_marker AS deleted,
  CASE WHEN c.is_delete_marker THEN NULL ELSE c.version_id END AS current_version_id,
  n.versions, n.markers
FROM cur c JOIN counts n USING (bucket, object_key)"""

EMBEDDING_JSON_ROUND_TRIP_SQL = """
SELECT tconst, model_version, embedding AS restored FROM title_vectors WHERE embedding IS NOT NULL"""
EMBEDDING_JSON_ROUND_TRIP_COLUMNS = ("tconst", "model_version", "restored")

# Valid title vectors of the first encoder version.
VALID_VECTORS_CTE = """
v AS (
  SELECT DISTINCT tconst, embedding FROM title_vectors
  WHERE model_version = 'enc-lite-1' AND embedding IS NOT NULL AND len(embedding) = 64
    AND list_count(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda x: isnan(x)))
    AND list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE))) > 0),
valid AS (SELECT * FROM v WHERE tconst IN (SELECT tconst FROM v GROUP BY tconst HAVING count(*) = 1))"""

SIMILAR_TITLES_SQL = f"""WITH {VALID_VECTORS_CTE},
d AS (
  SELECT tconst, CAST(embedding AS DOUBLE[]) AS e,
    sqrt(list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x))) AS norm
  FROM valid),
pairs AS (
  SELECT a.tconst, b.tconst AS neighbour_tconst,
    list_sum(list_transform(list_zip(a.e, b.e), lambda z: z[1] * z[2])) / (a.norm * b.norm) AS similarity
  FROM d a JOIN d b ON a.tconst <> b.tconst),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY tconst ORDER BY similarity DESC, neighbour_tconst) AS INTEGER)
    AS rank
  FROM pairs)
SELECT tconst, rank, neighbour_tconst, similarity FROM ranked WHERE rank <= 10"""

ALL_LABELS_CTE = f"""{SCORES_CTE},
computed_ends AS (SELECT DISTINCT period_end FROM viewer_profiles),
labels AS (
  SELECT period_end, marketplace_id, 'genre' AS axis, customer_id, min(segment_genre_id) AS segment
  FROM label_history WHERE segment_genre_id IS NOT NULL
    AND period_end NOT IN (SELECT period_end FROM computed_ends) GROUP BY ALL
  UNION ALL
  SELECT period_end, marketplace_id, 'habit', customer_id, min(segment_habit_id)
  FROM label_history WHERE segment_habit_id IS NOT NULL
    AND period_end NOT IN (SELECT period_end FROM computed_ends) GROUP BY ALL
  UNION ALL SELECT period_end, marketplace_id, 'genre', customer_id, segment_genre_id FROM assigned
  UNION ALL SELECT period_end, marketplace_id, 'habit', customer_id, segment_habit_id FROM assigned)"""

TRANSITIONS_ALL_PERIODS_SQL = f"""WITH {ALL_LABELS_CTE},
periods AS (
  SELECT lag(period_end) OVER (ORDER BY period_end) AS prev_period_end, period_end
  FROM (SELECT DISTINCT period_end FROM labels)),
pairs AS (SELECT * FROM periods WHERE prev_period_end IS NOT NULL),
aligned AS (
  SELECT coalesce(p.prev_period_end, c.prev_period_end) AS prev_period_end,
    coalesce(p.period_end, c.period_end) AS period_end,
    coalesce(p.marketplace_id, c.marketplace_id) AS marketplace_id, coalesce(p.axis, c.axis) AS axis,
    coalesce(p.customer_id, c.customer_id) AS customer_id,
    p.segment AS prev_segment, c.segment AS curr_segment
  FROM (SELECT x.prev_period_end, x.period_end, l.marketplace_id, l.axis, l.customer_id, l.segment
        FROM labels l JOIN pairs x ON l.period_end = x.prev_period_end) p
  FULL JOIN (SELECT x.prev_period_end, x.period_end, l.marketplace_id, l.axis, l.customer_id, l.segment
        FROM labels l JOIN pairs x ON l.period_end = x.period_end) c
  ON p.prev_period_end = c.prev_period_end AND p.period_end = c.period_end
    AND p.marketplace_id = c.marketplace_id AND p.axis = c.axis AND p.customer_id = c.customer_id),
counts AS (
  SELECT prev_period_end, period_end, marketplace_id, axis, prev_segment, curr_segment,
    count(DISTINCT customer_id) AS customers
  FROM aligned GROUP BY ALL)
SELECT *, customers / sum(customers) OVER (
  PARTITION BY prev_period_end, period_end, marketplace_id, axis, prev_segment) AS probability
FROM counts"""

READ_PROFILE_TSV_SQL = f"SELECT {', '.join(PROFILE_COLUMNS)} FROM viewer_profiles"

READ_SEGMENT_NAMES_CSV_SQL = "SELECT marketplace_id, segment_genre_id, segment_easy_name FROM segment_names"


def _pair_d2(features) -> str:
    return " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in features)


# Silhouette by brute force over all row pairs of a group (small data only).
SILHOUETTE_FIXED_SQL = f"""WITH {SCORES_CTE},
lab AS (
  SELECT p.*, g.cluster_id AS genre_seg, h.cluster_id AS habit_seg
  FROM prepared p JOIN genre_scores g USING ({K}) JOIN habit_scores h USING ({K})
  WHERE g.rn = 1 AND h.rn = 1),
pairs AS (
  SELECT a.marketplace_id, a.period_end, a.customer_id, 'genre' AS axis, a.genre_seg AS seg,
    b.genre_seg AS other, {_pair_d2(GENRES)} AS d
  FROM lab a JOIN lab b ON a.marketplace_id = b.marketplace_id AND a.period_end = b.period_end
    AND a.customer_id <> b.customer_id
  UNION ALL
  SELECT a.marketplace_id, a.period_end, a.customer_id, 'habit', a.habit_seg, b.habit_seg,
    {_pair_d2(HABIT_FEATURES)}
  FROM lab a JOIN lab b ON a.marketplace_id = b.marketplace_id AND a.period_end = b.period_end
    AND a.customer_id <> b.customer_id),
means AS (SELECT {K}, axis, seg, other, avg(d) AS md FROM pairs GROUP BY ALL),
per_row AS (
  SELECT {K}, axis, max(md) FILTER (WHERE other = seg) AS a, min(md) FILTER (WHERE other <> seg) AS b
  FROM means GROUP BY ALL)
SELECT {G}, axis, count(*) AS rows,
  avg(CASE WHEN a IS NULL OR a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM per_row WHERE b IS NOT NULL GROUP BY ALL"""

REFRESH_ALL_MARKETS_SQL = f"""WITH {SCORES_CTE},
c AS (SELECT {G}, count(*) AS current_profiles FROM current GROUP BY ALL),
p AS (SELECT {G}, count(*) AS prepared, count(*) FILTER (WHERE is_high_streamer = 1) AS high_streamers
      FROM prepared GROUP BY ALL),
a AS (SELECT {G}, count(*) AS assigned FROM assigned GROUP BY ALL)
SELECT c.marketplace_id, c.period_end, c.current_profiles, coalesce(p.prepared, 0) AS prepared,
  coalesce(p.high_streamers, 0) AS high_streamers, coalesce(a.assigned, 0) AS assigned
FROM c LEFT JOIN p USING ({G}) LEFT JOIN a USING ({G})"""

TITLE_HOURS_STREAM_SQL = """
WITH v AS (
  SELECT DISTINCT customer_id, content_type, tconst, gti, title, seconds_viewed, marketplace_id, period_end
  FROM title_views WHERE customer_id IS NOT NULL)
SELECT marketplace_id, period_end, tconst, sum(seconds_viewed) / 3600 AS hours_viewed,
  count(DISTINCT customer_id) AS customers_viewed
FROM v GROUP BY ALL"""

SCORE_PROFILES_STREAM_SQL = f"""WITH {SCORES_CTE}
SELECT {K}, segment_genre_id, segment_habit_id, is_high_streamer FROM assigned"""


CUSTOMER_SEGMENT_HISTORY_SQL = f"""WITH {ALL_LABELS_CTE},
marked AS (
  SELECT *, coalesce(lag(segment) OVER w = segment
    AND lag(period_end) OVER w = last_day(period_end - INTERVAL 3 MONTH), false) AS goes_on
  FROM labels WINDOW w AS (PARTITION BY marketplace_id, customer_id, axis ORDER BY period_end)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (
    PARTITION BY marketplace_id, customer_id, axis ORDER BY period_end) AS stay
  FROM marked)
SELECT marketplace_id, customer_id, axis, any_value(segment) AS segment_id, min(period_end) AS valid_from,
  max(period_end) AS valid_to, count(*) AS quarters, max(period_end) = DATE '2025-12-31' AS is_current
FROM numbered GROUP BY marketplace_id, customer_id, axis, stay"""

SEGMENT_RETENTION_SQL = f"""WITH {ALL_LABELS_CTE},
entry AS (
  SELECT marketplace_id, axis, customer_id, min(period_end) AS entry_period_end, arg_min(segment, period_end) AS entry_segment
  FROM labels GROUP BY ALL),
ends AS (SELECT period_end FROM viewer_profiles UNION SELECT period_end FROM label_history),
frame AS (
  SELECT e.*, q.period_end, l.segment FROM entry e JOIN ends q ON q.period_end >= e.entry_period_end
  LEFT JOIN labels l ON l.period_end = q.period_end AND l.marketplace_id = e.marketplace_id
    AND l.axis = e.axis AND l.customer_id = e.customer_id)
SELECT marketplace_id, axis, entry_period_end, entry_segment, period_end, count(*) AS entered,
  count(segment) AS active, count(*) FILTER (WHERE segment = entry_segment) AS loyal, count(segment) / count(*) AS retention
FROM frame GROUP BY marketplace_id, axis, entry_period_end, entry_segment, period_end"""

ROLL_BACK_STORE_SQL = """
WITH e AS (
  SELECT DISTINCT bucket, object_key, version_id, last_modified, is_delete_marker FROM object_versions
  WHERE bucket = 'seg-archive-east' AND starts_with(object_key, 'segments/')),
states AS (
  SELECT k.bucket, k.object_key,
    (SELECT CASE WHEN NOT is_delete_marker THEN version_id END FROM e WHERE e.bucket = k.bucket AND e.object_key = k.object_key
       AND last_modified <= TIMESTAMPTZ '2024-07-01 00:00:00+00' ORDER BY last_modified DESC, version_id DESC LIMIT 1) AS version_then,
    (SELECT CASE WHEN NOT is_delete_marker THEN version_id END FROM e WHERE e.bucket = k.bucket AND e.object_key = k.object_key
       ORDER BY last_modified DESC, version_id DESC LIMIT 1) AS version_now
  FROM (SELECT DISTINCT bucket, object_key FROM e) k)
SELECT *, CASE WHEN version_then IS NOT DISTINCT FROM version_now THEN 'keep'
  WHEN version_then IS NULL THEN 'delete' ELSE 'restore' END AS action FROM states"""

RECOMMEND_TITLES_SQL = f"""WITH {SCORES_CTE},
seen AS (
  SELECT DISTINCT {K}, a.segment_genre_id, v.tconst FROM title_views v JOIN assigned a USING ({K})),
audiences AS (SELECT {G}, segment_genre_id, tconst, count(*) AS audience FROM seen GROUP BY ALL),
ranked AS (
  SELECT a.marketplace_id, a.period_end, a.customer_id, a.segment_genre_id, t.tconst, t.audience,
    row_number() OVER (PARTITION BY a.marketplace_id, a.period_end, a.customer_id ORDER BY t.audience DESC, t.tconst) AS rank
  FROM assigned a JOIN audiences t USING ({G}, segment_genre_id)
  WHERE NOT EXISTS (FROM seen s WHERE s.marketplace_id = a.marketplace_id AND s.period_end = a.period_end
    AND s.customer_id = a.customer_id AND s.tconst = t.tconst))
SELECT * FROM ranked WHERE rank <= 10"""


def _moves(axis: str, table: str, features) -> str:
    """One row for each move on ``axis`` and each of its features."""
    return "\nUNION ALL\n".join(
        f"""SELECT m.marketplace_id, m.period_end, '{axis}' AS axis, m.prev_segment, m.curr_segment, '{f}' AS feature,
  m.customers, m.b.{f} AS mean_before, m.a.{f} AS mean_after, 2 * (c.{f} - p.{f}) * (m.a.{f} - m.b.{f}) AS pull
FROM {axis}_moves m JOIN {table} p ON p.marketplace_id = m.marketplace_id AND p.cluster_id = m.prev_segment
JOIN {table} c ON c.marketplace_id = m.marketplace_id AND c.cluster_id = m.curr_segment"""
        for f in features
    )


def _moves_cte(axis: str, features) -> str:
    before, after = ("{" + ", ".join(f"'{f}': avg({side}.{f})" for f in features) + "}" for side in "xy")
    return f"""
{axis}_moves AS MATERIALIZED (
  SELECT n.marketplace_id, n.period_end, o.cluster_id AS prev_segment, n.cluster_id AS curr_segment,
    count(*) AS customers, {before} AS b, {after} AS a
  FROM {axis}_scores n
  JOIN {axis}_scores o ON o.marketplace_id = n.marketplace_id AND o.customer_id = n.customer_id
    AND o.period_end = last_day(n.period_end - INTERVAL 3 MONTH)
  JOIN prepared x ON x.marketplace_id = o.marketplace_id AND x.customer_id = o.customer_id AND x.period_end = o.period_end
  JOIN prepared y ON y.marketplace_id = n.marketplace_id AND y.customer_id = n.customer_id AND y.period_end = n.period_end
  WHERE n.rn = 1 AND o.rn = 1 AND n.cluster_id != o.cluster_id GROUP BY ALL)"""


EXPLAIN_SEGMENT_MOVES_SQL = f"""WITH {SCORES_CTE},{_moves_cte('genre', GENRES)},{_moves_cte('habit', HABIT_FEATURES)}
{_moves('genre', 'genre_centroids', GENRES)}
UNION ALL
{_moves('habit', 'habit_centroids', HABIT_FEATURES)}"""

RENEW_TITLE_VECTORS_SQL = """
WITH texts AS (
  SELECT tconst, max(updated_at) AS updated_at FROM title_catalog WHERE summary IS NOT NULL GROUP BY tconst),
stored AS (
  SELECT tconst, created_at, coalesce(len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x != 0)) > 0, false) AS valid
  FROM title_vectors WHERE model_version = 'enc-lite-1'),
titles AS (SELECT tconst FROM texts UNION SELECT tconst FROM stored)
SELECT tconst, CASE
  WHEN tconst NOT IN (SELECT tconst FROM texts) THEN 'orphan'
  WHEN tconst NOT IN (SELECT tconst FROM stored) THEN 'missing'
  WHEN tconst NOT IN (SELECT tconst FROM stored WHERE valid) THEN 'invalid'
  WHEN tconst NOT IN (SELECT tconst FROM stored JOIN texts USING (tconst) WHERE valid AND created_at >= updated_at) THEN 'outdated'
  ELSE 'current' END AS status FROM titles"""
