"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs`` return.

Each constant is a self-contained query over the input tables registered as
views under their table names.  They are written independently of the Spark
code: the client roll-up joins back instead of using windows, ranks use plain
window functions, and the dominant-phone gap is a self-join.
"""

from __future__ import annotations

from dialwise.config import DEFAULT_AS_OF, DEFAULT_CONFIG, V3_0_CONFIG, ScoreConfig


def _ladder_sql(col: str, steps, default, quote: bool = False) -> str:
    fmt = (lambda v: f"'{v}'") if quote else (lambda v: f"{float(v)!r}::DOUBLE")
    parts = " ".join(f"WHEN {col} >= {t} THEN {fmt(v)}" for t, v in steps)
    return f"CASE {parts} ELSE {fmt(default)} END"


def _layer_sql(rate: str, rec: str, fat: str, w) -> str:
    terms = []
    for weight, value in ((w.rate, rate), (w.recency, rec), (w.rest, f"(1.0::DOUBLE - {fat})")):
        if weight:
            terms.append(f"{float(weight)!r}::DOUBLE * {value}")
    return " + ".join(terms)


def score_ctes(
    as_of: str = DEFAULT_AS_OF,
    since: str | None = None,
    cfg: ScoreConfig = DEFAULT_CONFIG,
    start_sql: str | None = None,
    source: str = "call_attempts",
) -> str:
    """WITH-clause defining scoped, labelled, phone_metrics, client_metrics,
    scored (with factors and scores), ranked and contact_scores."""
    since = cfg.since if since is None else since
    start = start_sql or f"TIMESTAMP '{since}'"
    now = f"TIMESTAMP '{as_of}'"
    d = cfg.decimals
    return f"""
WITH rp AS (
  SELECT DISTINCT outcome_id FROM outcome_flags
  WHERE flag_id = {cfg.flag_id} AND outcome_id IS NOT NULL
),
scoped AS (
  SELECT call_id, client_id, rtrim(phone, ' ') AS phone, called_at, connected, talk_seconds,
         outcome_id, campaign_id, mailing_id
  FROM {source}
  WHERE client_id IS NOT NULL AND called_at >= {start} AND called_at <= {now}
),
labelled AS (
  SELECT s.*,
    CASE WHEN NOT coalesce(s.connected, false) THEN 'unanswered'
         WHEN rp.outcome_id IS NOT NULL THEN 'right_party' ELSE 'third_party' END AS outcome,
    (coalesce(s.connected, false) AND rp.outcome_id IS NOT NULL) AS is_right_party
  FROM scoped s LEFT JOIN rp ON s.outcome_id = rp.outcome_id
),
pm_raw AS (
  SELECT client_id, phone,
    count(*) AS phone_attempts,
    count(*) FILTER (WHERE connected) AS phone_answered,
    count(*) FILTER (WHERE is_right_party) AS phone_right_party,
    min(called_at) AS phone_first_call,
    max(called_at) AS phone_last_call,
    count(*) FILTER (WHERE called_at >= {now} - INTERVAL {cfg.window_days} DAY) AS phone_recent_attempts,
    count(*) FILTER (WHERE connected AND called_at >= {now} - INTERVAL {cfg.window_days} DAY)
      AS phone_recent_answered,
    count(DISTINCT campaign_id) AS phone_campaigns,
    count(DISTINCT mailing_id) AS phone_mailings,
    sum(CASE WHEN connected THEN talk_seconds END) AS talk_sum,
    count(CASE WHEN connected THEN talk_seconds END) AS talk_n
  FROM labelled GROUP BY client_id, phone
),
phone_metrics AS (
  SELECT client_id, phone, phone_attempts, phone_answered, phone_right_party,
    coalesce(phone_answered::DOUBLE / nullif(phone_attempts, 0), 0.0) AS phone_answer_rate,
    coalesce(phone_right_party::DOUBLE / nullif(phone_answered, 0), 0.0) AS phone_right_party_rate,
    phone_first_call, phone_last_call,
    date_diff('day', phone_last_call::DATE, ({now})::DATE)::INTEGER AS phone_days_idle,
    phone_recent_attempts, phone_recent_answered, phone_campaigns, phone_mailings,
    coalesce(talk_sum // nullif(talk_n, 0), 0)::BIGINT AS phone_avg_talk_seconds
  FROM pm_raw
),
client_metrics AS (
  SELECT client_id,
    sum(phone_attempts)::BIGINT AS client_attempts,
    sum(phone_answered)::BIGINT AS client_answered,
    sum(phone_right_party)::BIGINT AS client_right_party,
    coalesce(sum(phone_answered)::DOUBLE / nullif(sum(phone_attempts), 0), 0.0) AS client_answer_rate,
    min(phone_days_idle)::INTEGER AS client_days_idle,
    sum(phone_recent_attempts)::BIGINT AS client_recent_attempts,
    sum(phone_recent_answered)::BIGINT AS client_recent_answered,
    count(*)::BIGINT AS client_phones
  FROM phone_metrics GROUP BY client_id
),
factored AS (
  SELECT p.*, c.client_attempts, c.client_answered, c.client_right_party, c.client_answer_rate,
    c.client_days_idle, c.client_recent_attempts, c.client_recent_answered, c.client_phones,
    {_ladder_sql('p.phone_days_idle', cfg.recency_steps, cfg.recency_floor)} AS phone_recency,
    {_ladder_sql('c.client_days_idle', cfg.recency_steps, cfg.recency_floor)} AS client_recency,
    {_ladder_sql('p.phone_recent_attempts', cfg.phone_fatigue_steps, cfg.fatigue_floor)} AS phone_fatigue,
    {_ladder_sql('c.client_recent_attempts', cfg.client_fatigue_steps, cfg.fatigue_floor)} AS client_fatigue
  FROM phone_metrics p JOIN client_metrics c ON p.client_id = c.client_id
),
layered AS (
  SELECT *,
    {_layer_sql('phone_answer_rate', 'phone_recency', 'phone_fatigue', cfg.phone_layer)} AS phone_score,
    {_layer_sql('client_answer_rate', 'client_recency', 'client_fatigue', cfg.client_layer)} AS client_score
  FROM factored
),
blended AS (
  SELECT *, 100.0::DOUBLE * ({float(cfg.phone_weight)!r}::DOUBLE * phone_score
                           + {float(cfg.client_weight)!r}::DOUBLE * client_score) AS final_score
  FROM layered
),
scored AS (
  SELECT *, {_ladder_sql(f'round(final_score, {d})', cfg.grade_steps, cfg.grade_floor, quote=True)} AS grade
  FROM blended
),
ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY client_id ORDER BY round(phone_score, {d}) DESC,
      round(phone_answer_rate, {d}) DESC, phone_recent_attempts ASC, phone_days_idle DESC,
      phone_attempts DESC, phone ASC NULLS FIRST))::INTEGER AS phone_rank
  FROM scored
),
contact_scores AS (
  SELECT r.client_id, d.client_code, r.phone, r.phone_rank,
    CASE WHEN r.phone_rank = 1 THEN 1 ELSE 0 END AS is_best_phone,
    r.phone_attempts, r.phone_answered, r.phone_right_party, r.phone_answer_rate,
    r.phone_right_party_rate, r.phone_first_call, r.phone_last_call, r.phone_days_idle,
    r.phone_recent_attempts, r.phone_recent_answered, r.phone_campaigns, r.phone_mailings,
    r.phone_avg_talk_seconds, r.client_attempts, r.client_answered, r.client_right_party,
    r.client_answer_rate, r.client_days_idle, r.client_recent_attempts, r.client_recent_answered,
    r.client_phones, r.phone_score, r.client_score, r.final_score, r.grade
  FROM ranked r LEFT JOIN client_directory d ON r.client_id = d.client_id
),
best AS (
  SELECT * FROM contact_scores WHERE phone_rank = 1
)
"""


def later_ctes(as_of: str = DEFAULT_AS_OF, horizon_days: int = 30, cfg: ScoreConfig = DEFAULT_CONFIG) -> str:
    """Extra CTEs (to append after ``score_ctes``) for calls after ``as_of``."""
    now = f"TIMESTAMP '{as_of}'"
    return f""",
later AS (
  SELECT l.call_id, l.client_id, rtrim(l.phone, ' ') AS phone, l.called_at, l.connected,
    l.outcome_id, l.campaign_id,
    coalesce(l.connected, false) AS hit,
    (coalesce(l.connected, false) AND l.outcome_id IN (SELECT outcome_id FROM rp)) AS rp_hit
  FROM call_attempts l
  WHERE l.client_id IS NOT NULL AND l.called_at > {now}
    AND l.called_at <= {now} + INTERVAL {horizon_days} DAY
),
matched AS (
  SELECT s.client_id, s.phone, s.grade, s.final_score, s.phone_score, s.client_score,
         l.call_id, l.hit, l.rp_hit, l.campaign_id
  FROM contact_scores s JOIN later l
    ON s.client_id = l.client_id AND s.phone IS NOT DISTINCT FROM l.phone
)
"""


_S = score_ctes()
_L = later_ctes()

SCOPED_CALLS_SQL = _S + "SELECT call_id, client_id, phone, called_at, connected, talk_seconds, outcome_id, campaign_id, mailing_id FROM scoped"

LABELLED_CALLS_SQL = _S + "SELECT call_id, client_id, phone, called_at, connected, outcome_id, outcome, is_right_party FROM labelled"

PHONE_METRICS_SQL = _S + "SELECT * FROM phone_metrics"

CLIENT_METRICS_SQL = _S + "SELECT * FROM client_metrics"

SCORE_FACTORS_SQL = _S + "SELECT client_id, phone, phone_recency, client_recency, phone_fatigue, client_fatigue FROM scored"

LAYER_SCORES_SQL = _S + "SELECT client_id, phone, phone_score, client_score, final_score, grade FROM scored"

PHONE_RANKING_SQL = _S + "SELECT client_id, phone, phone_rank, CASE WHEN phone_rank = 1 THEN 1 ELSE 0 END AS is_best_phone FROM ranked"

CONTACT_SCORES_SQL = _S + "SELECT * FROM contact_scores"

SHARED_RANKS_SQL = _S + """
SELECT a.client_id, a.phone, a.phone_score,
  (1 + (SELECT count(*) FROM scored b WHERE b.client_id = a.client_id
        AND round(b.phone_score, 9) > round(a.phone_score, 9)))::INTEGER AS shared_rank
FROM scored a"""

ROLLING_HISTORY_SCORES_SQL = score_ctes(start_sql=f"TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 6 MONTH") + "SELECT * FROM contact_scores"

BEST_PHONES_SQL = _S + """
SELECT row_number() OVER (ORDER BY round(final_score, 9) DESC, client_id ASC) AS queue_position,
  client_id, client_code, phone, phone_score, client_score, final_score, grade
FROM best"""

ORDERED_QUEUE_SQL = _S + """
SELECT row_number() OVER (ORDER BY round(final_score, 9) DESC, client_id ASC, phone ASC NULLS FIRST)
  AS queue_position, client_id, client_code, phone, phone_rank, final_score, grade
FROM contact_scores"""

TOP_PHONES_SQL = _S + "SELECT client_id, phone_rank, phone, phone_score, final_score, grade FROM contact_scores WHERE phone_rank <= 2"

PRIORITY_QUEUE_SQL = _S + """
SELECT row_number() OVER (ORDER BY round(final_score, 9) DESC, client_id ASC) AS queue_position,
  client_id, client_code, phone, phone_score, client_score, final_score, grade
FROM best WHERE grade IN ('A', 'B')"""

DOMINANT_PHONES_SQL = _S + """
SELECT b1.client_id, b1.phone, b1.phone_score AS best_score, b2.phone_score AS second_score,
  round(b1.phone_score - b2.phone_score, 9) AS gap
FROM contact_scores b1 JOIN contact_scores b2
  ON b1.client_id = b2.client_id AND b1.phone_rank = 1 AND b2.phone_rank = 2
WHERE round(b1.phone_score - b2.phone_score, 9) > 0.30"""

CAPACITY_QUEUE_SQL = _S + """
SELECT c.capacity, b.client_id, c.cutoff::INTEGER AS cutoff, b.phone, b.final_score, b.grade
FROM best b JOIN (VALUES ('low', 70), ('medium', 50), ('high', 30), ('mass', 20)) c(capacity, cutoff)
  ON round(b.final_score, 9) >= c.cutoff"""

COMBINED_QUEUE_SQL = _S + """,
joined AS (
  SELECT b.client_id, b.phone, b.final_score, p.propensity, b.final_score * p.propensity AS combined_score
  FROM best b LEFT JOIN propensity_scores p ON b.client_id = p.client_id
)
SELECT row_number() OVER (ORDER BY combined_score DESC NULLS LAST, round(final_score, 9) DESC, client_id ASC)
  AS queue_position, client_id, phone, final_score, propensity, combined_score
FROM joined"""

GRADE_FILTER_SQL = _S + "SELECT client_id, phone, phone_rank, final_score, grade FROM contact_scores WHERE grade IN ('E')"

GLOBAL_TOP_N_SQL = _S + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY round(final_score, 9) DESC, client_id ASC) AS queue_position,
    client_id, phone, final_score, grade FROM best
) WHERE queue_position <= 1000"""

SCORE_BREAKDOWN_SQL = _S + """
SELECT client_id, phone, 42.0 * phone_answer_rate AS pts_phone_rate, 14.0 * phone_recency AS pts_phone_recency,
  14.0 * (1.0 - phone_fatigue) AS pts_phone_rest, 18.0 * client_answer_rate AS pts_client_rate,
  6.0 * client_recency AS pts_client_recency, 6.0 * (1.0 - client_fatigue) AS pts_client_rest, final_score
FROM scored"""

_V3 = score_ctes(cfg=V3_0_CONFIG)

SCORES_V3_0_SQL = _V3 + "SELECT client_id, phone, phone_rank, phone_score, client_score, final_score, grade FROM ranked"

PHONE_BANDS_SQL = _S + """
SELECT client_id, phone,
  CASE WHEN phone_attempts > 50 THEN 'heavy' WHEN phone_attempts >= 21 THEN 'high'
       WHEN phone_attempts >= 6 THEN 'moderate' ELSE 'low' END AS exposure_band,
  CASE WHEN round(phone_answer_rate, 9) > 0.40 THEN 'excellent' WHEN round(phone_answer_rate, 9) >= 0.20 THEN 'good'
       WHEN round(phone_answer_rate, 9) >= 0.05 THEN 'weak' ELSE 'critical' END AS answer_band,
  CASE WHEN phone_answered = 0 THEN NULL WHEN round(phone_right_party_rate, 9) > 0.80 THEN 'personal'
       WHEN round(phone_right_party_rate, 9) >= 0.50 THEN 'shared'
       WHEN round(phone_right_party_rate, 9) >= 0.20 THEN 'third_party_risk'
       ELSE 'business_or_third_party' END AS ownership_band,
  CASE WHEN phone_answered = 0 THEN NULL WHEN phone_avg_talk_seconds >= 60 THEN 'substantial'
       WHEN phone_avg_talk_seconds >= 30 THEN 'short' WHEN phone_avg_talk_seconds >= 10 THEN 'brief'
       ELSE 'hang_up' END AS engagement_band,
  phone_attempts < 5 AS is_low_volume
FROM phone_metrics"""

CLIENT_PROFILES_SQL = _S + """
SELECT client_id, client_attempts, client_answer_rate,
  CASE WHEN round(client_answer_rate, 9) > 0.35 THEN 'receptive' WHEN round(client_answer_rate, 9) >= 0.15 THEN 'selective'
       WHEN round(client_answer_rate, 9) >= 0.05 THEN 'elusive' ELSE 'blocker' END AS client_profile
FROM client_metrics"""

REST_PRESSURE_BANDS_SQL = _S + """
SELECT client_id, phone,
  CASE WHEN phone_days_idle >= 60 THEN 'long_rest' WHEN phone_days_idle >= 30 THEN 'moderate_rest'
       WHEN phone_days_idle >= 14 THEN 'recent' ELSE 'very_recent' END AS phone_rest,
  CASE WHEN client_days_idle >= 60 THEN 'long_rest' WHEN client_days_idle >= 30 THEN 'moderate_rest'
       WHEN client_days_idle >= 14 THEN 'recent' ELSE 'very_recent' END AS client_rest,
  CASE WHEN phone_recent_attempts >= 6 THEN 'saturated' WHEN phone_recent_attempts >= 4 THEN 'high'
       WHEN phone_recent_attempts >= 2 THEN 'moderate' ELSE 'none' END AS phone_pressure,
  CASE WHEN client_recent_attempts >= 12 THEN 'saturated' WHEN client_recent_attempts >= 8 THEN 'high'
       WHEN client_recent_attempts >= 4 THEN 'moderate' ELSE 'none' END AS client_pressure
FROM scored"""

GRADE_ACTIONS_SQL = _S + """
SELECT s.client_id, s.phone, s.grade, a.action, a.colour
FROM scored s JOIN (VALUES ('A', 'dial_first', 'green'), ('B', 'prioritise', 'yellow'),
  ('C', 'consider_other_channel', 'orange'), ('D', 'only_if_queue_empty', 'red'),
  ('E', 'consider_exclusion', 'black')) a(grade, action, colour) ON s.grade = a.grade"""

REMOVAL_CANDIDATES_SQL = _S + """
SELECT client_id, phone, phone_attempts, phone_answered, phone_answer_rate, phone_last_call
FROM phone_metrics WHERE round(phone_answer_rate, 9) < 0.05 AND phone_attempts >= 5"""

SHARED_PHONES_SQL = _S + """
SELECT phone, count(DISTINCT client_id) AS clients, list_sort(list(DISTINCT client_id)) AS client_ids,
  sum(phone_attempts)::BIGINT AS attempts
FROM phone_metrics WHERE phone IS NOT NULL GROUP BY phone HAVING count(DISTINCT client_id) >= 2"""

GRADE_DISTRIBUTION_SQL = _S + """
SELECT g.grade,
  (SELECT count(*) FROM contact_scores s WHERE s.grade = g.grade) AS pairs,
  coalesce((SELECT count(*) FROM contact_scores s WHERE s.grade = g.grade)::DOUBLE
           / nullif((SELECT count(*) FROM contact_scores), 0), 0.0) AS pair_share,
  (SELECT count(*) FROM best s WHERE s.grade = g.grade) AS clients,
  coalesce((SELECT count(*) FROM best s WHERE s.grade = g.grade)::DOUBLE
           / nullif((SELECT count(*) FROM best), 0), 0.0) AS client_share
FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) g(grade)"""

DIRECTORY_MISSES_SQL = _S + """
SELECT s.client_id, count(*) AS pairs, max(s.client_attempts) AS client_attempts
FROM contact_scores s WHERE s.client_id NOT IN (SELECT client_id FROM client_directory)
GROUP BY s.client_id"""

HIT_RATE_BY_GRADE_SQL = _S + _L + """
SELECT grade, count(DISTINCT (client_id, phone)) AS pairs, count(*) AS later_attempts,
  count(*) FILTER (WHERE hit) AS later_hits,
  (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS hit_rate
FROM matched GROUP BY grade"""

GRADE_LIFT_SQL = _S + _L + """,
hr AS (
  SELECT grade, (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS hit_rate FROM matched GROUP BY grade
)
SELECT (SELECT hit_rate FROM hr WHERE grade = 'A') AS hit_rate_a,
       (SELECT hit_rate FROM hr WHERE grade = 'E') AS hit_rate_e,
       (SELECT hit_rate FROM hr WHERE grade = 'A') / nullif((SELECT hit_rate FROM hr WHERE grade = 'E'), 0) AS lift"""

ATTEMPT_REDUCTION_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE called_at > TIMESTAMP '{DEFAULT_AS_OF}' - INTERVAL 30 DAY
                           AND called_at <= TIMESTAMP '{DEFAULT_AS_OF}') AS attempts_before,
         count(*) FILTER (WHERE called_at > TIMESTAMP '{DEFAULT_AS_OF}'
                           AND called_at <= TIMESTAMP '{DEFAULT_AS_OF}' + INTERVAL 30 DAY) AS attempts_after
  FROM call_attempts
)
SELECT attempts_before, attempts_after,
  attempts_after::DOUBLE / nullif(attempts_before, 0) AS attempt_ratio,
  1.0 - attempts_after::DOUBLE / nullif(attempts_before, 0) AS reduction
FROM c"""

BEST_PHONE_ACCURACY_SQL = _S + _L + """,
rp_calls AS (
  SELECT l.client_id, l.phone, b.phone AS best_phone FROM later l JOIN best b ON l.client_id = b.client_id
  WHERE l.rp_hit
)
SELECT count(*) AS right_party_contacts,
  count(*) FILTER (WHERE phone IS NOT DISTINCT FROM best_phone) AS on_best_phone,
  (count(*) FILTER (WHERE phone IS NOT DISTINCT FROM best_phone))::DOUBLE / nullif(count(*), 0) AS accuracy
FROM rp_calls"""

SCORE_CALIBRATION_SQL = _S + _L + """,
buckets AS (
  SELECT client_id, phone, final_score,
    least(floor(round(final_score, 9) / 10) * 10, 90)::INTEGER AS score_bucket FROM contact_scores
),
per_pair AS (
  SELECT b.client_id, b.phone, b.score_bucket, b.final_score,
    (SELECT count(*) FROM matched m WHERE m.client_id = b.client_id AND m.phone IS NOT DISTINCT FROM b.phone) AS att,
    (SELECT count(*) FROM matched m WHERE m.client_id = b.client_id AND m.phone IS NOT DISTINCT FROM b.phone AND m.hit) AS hits
  FROM buckets b
)
SELECT score_bucket, count(*) AS pairs, avg(final_score) AS mean_final_score,
  sum(att)::BIGINT AS later_attempts, sum(hits)::BIGINT AS later_hits,
  sum(hits)::DOUBLE / nullif(sum(att), 0) AS hit_rate
FROM per_pair GROUP BY score_bucket"""

CAMPAIGN_GRADE_MIX_SQL = _S + _L + """
SELECT campaign_id, grade, count(*) AS later_attempts, count(*) FILTER (WHERE hit) AS later_hits
FROM matched GROUP BY campaign_id, grade"""

WEIGHT_GRID_BACKTEST_SQL = _S + _L + """,
grid AS (SELECT unnest([0.5, 0.6, 0.7, 0.8, 0.9])::DOUBLE AS phone_weight),
graded AS (
  SELECT g.phone_weight, s.client_id, s.phone,
    CASE WHEN round(100.0 * (g.phone_weight * s.phone_score + (1.0 - g.phone_weight) * s.client_score), 9) >= 80 THEN 'A'
         WHEN round(100.0 * (g.phone_weight * s.phone_score + (1.0 - g.phone_weight) * s.client_score), 9) >= 60 THEN 'B'
         WHEN round(100.0 * (g.phone_weight * s.phone_score + (1.0 - g.phone_weight) * s.client_score), 9) >= 40 THEN 'C'
         WHEN round(100.0 * (g.phone_weight * s.phone_score + (1.0 - g.phone_weight) * s.client_score), 9) >= 20 THEN 'D'
         ELSE 'E' END AS wgrade
  FROM grid g, scored s
),
hits AS (
  SELECT gr.phone_weight, gr.wgrade, count(m.call_id) AS att, count(m.call_id) FILTER (WHERE m.hit) AS hit
  FROM graded gr LEFT JOIN matched m ON gr.client_id = m.client_id AND gr.phone IS NOT DISTINCT FROM m.phone
  GROUP BY gr.phone_weight, gr.wgrade
),
counts AS (SELECT phone_weight, wgrade, count(*) AS n FROM graded GROUP BY phone_weight, wgrade),
rates AS (
  SELECT g.phone_weight,
    coalesce((SELECT n FROM counts c WHERE c.phone_weight = g.phone_weight AND c.wgrade = 'A'), 0) AS pairs_a,
    coalesce((SELECT n FROM counts c WHERE c.phone_weight = g.phone_weight AND c.wgrade = 'E'), 0) AS pairs_e,
    (SELECT hit::DOUBLE / nullif(att, 0) FROM hits h WHERE h.phone_weight = g.phone_weight AND h.wgrade = 'A') AS hit_rate_a,
    (SELECT hit::DOUBLE / nullif(att, 0) FROM hits h WHERE h.phone_weight = g.phone_weight AND h.wgrade = 'E') AS hit_rate_e
  FROM grid g
)
SELECT phone_weight, pairs_a, pairs_e, hit_rate_a, hit_rate_e, hit_rate_a / nullif(hit_rate_e, 0) AS lift FROM rates"""

CALL_LOG_QUALITY_SQL = """
WITH cfg AS (SELECT DISTINCT outcome_id FROM outcome_flags WHERE outcome_id IS NOT NULL),
t AS (SELECT count(*) AS total FROM call_attempts),
checks AS (
  SELECT 'null_client' AS "check", count(*) FILTER (WHERE client_id IS NULL) AS rows FROM call_attempts
  UNION ALL SELECT 'placeholder_client', count(*) FILTER (WHERE client_id = 1) FROM call_attempts
  UNION ALL SELECT 'null_phone', count(*) FILTER (WHERE phone IS NULL) FROM call_attempts
  UNION ALL SELECT 'blank_phone', count(*) FILTER (WHERE phone IS NOT NULL AND replace(phone, ' ', '') = '') FROM call_attempts
  UNION ALL SELECT 'trailing_space', count(*) FILTER (WHERE phone LIKE '% ') FROM call_attempts
  UNION ALL SELECT 'non_digit_phone', count(*) FILTER (WHERE phone IS NOT NULL AND rtrim(phone, ' ') <> ''
                                                      AND NOT regexp_full_match(rtrim(phone, ' '), '[0-9]+')) FROM call_attempts
  UNION ALL SELECT 'null_connected', count(*) FILTER (WHERE connected IS NULL) FROM call_attempts
  UNION ALL SELECT 'null_talk_on_connected', count(*) FILTER (WHERE connected AND talk_seconds IS NULL) FROM call_attempts
  UNION ALL SELECT 'negative_talk', count(*) FILTER (WHERE talk_seconds < 0) FROM call_attempts
  UNION ALL SELECT 'talk_over_4h', count(*) FILTER (WHERE talk_seconds > 14400) FROM call_attempts
  UNION ALL SELECT 'null_outcome', count(*) FILTER (WHERE outcome_id IS NULL) FROM call_attempts
  UNION ALL SELECT 'unconfigured_outcome', count(*) FILTER (WHERE outcome_id IS NOT NULL
                                                           AND outcome_id NOT IN (SELECT outcome_id FROM cfg)) FROM call_attempts
  UNION ALL SELECT 'before_2000', count(*) FILTER (WHERE year(called_at) < 2000) FROM call_attempts
  UNION ALL SELECT 'after_2030', count(*) FILTER (WHERE year(called_at) > 2030) FROM call_attempts
  UNION ALL SELECT 'double_logged', coalesce(sum(n - 1), 0) FROM (
    SELECT count(*) AS n FROM call_attempts
    GROUP BY client_id, phone, called_at, connected, talk_seconds, outcome_id, campaign_id, mailing_id)
)
SELECT "check", rows::BIGINT AS rows, coalesce(rows::DOUBLE / nullif(total, 0), 0.0) AS share FROM checks, t"""

REPEATED_CALL_RECORDS_SQL = """
SELECT min(call_id) AS first_call_id, list_sort(list(call_id)) AS call_ids, count(*) AS copies,
  client_id, phone, called_at
FROM call_attempts
GROUP BY client_id, phone, called_at, connected, talk_seconds, outcome_id, campaign_id, mailing_id
HAVING count(*) >= 2"""

FLAG_COVERAGE_SQL = """
WITH ids AS (
  SELECT outcome_id FROM call_attempts WHERE outcome_id IS NOT NULL
  UNION SELECT outcome_id FROM outcome_flags WHERE outcome_id IS NOT NULL
)
SELECT i.outcome_id,
  (SELECT count(*) FROM call_attempts c WHERE c.outcome_id = i.outcome_id) AS attempts,
  (SELECT count(*) FROM call_attempts c WHERE c.outcome_id = i.outcome_id AND c.connected) AS connected_attempts,
  EXISTS (SELECT 1 FROM outcome_flags f WHERE f.outcome_id = i.outcome_id AND f.flag_id = 2126) AS is_right_party,
  (SELECT count(*) FROM outcome_flags f WHERE f.outcome_id = i.outcome_id AND f.flag_id = 2126) AS flag_rows,
  coalesce((SELECT list_sort(list(DISTINCT f.flag_id)) FROM outcome_flags f
            WHERE f.outcome_id = i.outcome_id AND f.flag_id <> 2126 AND f.flag_id IS NOT NULL), []) AS other_flags
FROM ids i"""

MOST_DIALLED_PHONES_SQL = """
WITH p AS (
  SELECT rtrim(phone, ' ') AS phone, count(*) AS attempts, count(DISTINCT client_id) AS clients,
    count(*) FILTER (WHERE connected) AS answered
  FROM call_attempts WHERE phone IS NOT NULL AND rtrim(phone, ' ') <> ''
  GROUP BY rtrim(phone, ' ')
)
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY attempts DESC, phone ASC))::INTEGER AS position, phone, attempts, clients, answered
  FROM p
) WHERE position <= 20"""

_EXPORT_CTES = r"""
WITH lines AS (
  SELECT source_file, line_no, count(*) AS copies, max(exported_at) AS exported_at, max(call_code) AS call_code,
    max(client_ref) AS client_ref, max(phone_number) AS phone_number, max(call_time) AS call_time,
    max(connected_flag) AS connected_flag, max(talk_time) AS talk_time, max(process_type) AS process_type,
    max(campaign) AS campaign, max(mailing) AS mailing
  FROM dialer_export GROUP BY source_file, line_no
),
parsed AS (
  SELECT *, regexp_replace(call_code, '^\s+|\s+$', '', 'g') AS code,
    CASE
      WHEN regexp_full_match(call_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(call_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(call_time, '%d/%m/%Y %H:%M:%S')
    END AS parsed_time
  FROM lines
),
validated AS (
  SELECT *,
    CASE
      WHEN NOT regexp_full_match(code, '[0-9]{1,18}') THEN 'bad_call_code'
      WHEN NOT (regexp_full_match(client_ref, '[0-9]+') OR client_ref = '' OR client_ref = 'NULL') THEN 'bad_client'
      WHEN parsed_time IS NULL THEN 'bad_call_time'
      WHEN connected_flag NOT IN ('0', '1') THEN 'bad_connected'
      WHEN NOT (talk_time = '' OR regexp_full_match(talk_time, '[0-9]+')) THEN 'bad_talk_time'
      WHEN NOT ((process_type = '' OR regexp_full_match(process_type, '[0-9]+'))
            AND (campaign = '' OR regexp_full_match(campaign, '[0-9]+'))
            AND (mailing = '' OR regexp_full_match(mailing, '[0-9]+'))) THEN 'bad_code'
    END AS reason
  FROM parsed
),
mapped AS (
  SELECT code::BIGINT AS call_id,
    CASE WHEN client_ref IN ('', 'NULL', '0') THEN NULL ELSE TRY_CAST(client_ref AS BIGINT) END AS client_id,
    nullif(rtrim(phone_number, ' '), '') AS phone,
    parsed_time AS called_at,
    connected_flag = '1' AS connected,
    CASE WHEN talk_time = '' THEN NULL ELSE TRY_CAST(talk_time AS INTEGER) END AS talk_seconds,
    CASE WHEN process_type = '' THEN NULL ELSE TRY_CAST(process_type AS BIGINT) END AS outcome_id,
    CASE WHEN campaign = '' THEN NULL ELSE TRY_CAST(campaign AS BIGINT) END AS campaign_id,
    CASE WHEN mailing = '' THEN NULL ELSE TRY_CAST(mailing AS BIGINT) END AS mailing_id,
    exported_at, source_file, line_no
  FROM validated WHERE reason IS NULL
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY exported_at DESC, source_file DESC, line_no DESC) AS rn
    FROM mapped
  ) WHERE rn = 1
),
merged AS (
  SELECT call_id, client_id, phone, called_at, connected, talk_seconds, outcome_id, campaign_id, mailing_id
  FROM call_attempts WHERE call_id NOT IN (SELECT call_id FROM winners)
  UNION ALL
  SELECT call_id, client_id, phone, called_at, connected, talk_seconds, outcome_id, campaign_id, mailing_id FROM winners
)
"""

DIALER_EXPORT_VALIDATION_SQL = _EXPORT_CTES + "SELECT source_file, line_no, copies, reason IS NULL AS is_valid, reason FROM validated"

DIALER_EXPORT_UPSERT_SQL = _EXPORT_CTES + "SELECT * FROM merged"

CALL_LOG_LOAD_SQL = """
SELECT call_id, client_id, rtrim(phone, ' ') AS phone, called_at, connected, talk_seconds, outcome_id,
  campaign_id, mailing_id, called_at::DATE AS call_date
FROM call_attempts"""

SCORE_SNAPSHOT_SQL = _S + f"SELECT DATE '{DEFAULT_AS_OF[:10]}' AS as_of_date, TIMESTAMP '{DEFAULT_AS_OF}' AS as_of, * FROM contact_scores"

DIALER_QUEUE_EXPORT_SQL = _S + f"""
SELECT DATE '{DEFAULT_AS_OF[:10]}' AS as_of_date, client_id,
  row_number() OVER (ORDER BY round(final_score, 9) DESC, client_id ASC) AS queue_position,
  phone, client_code, final_score, grade
FROM best WHERE grade IN ('A', 'B')"""

SMOOTHED_ANSWER_RATES_SQL = _S + """,
prior AS (SELECT sum(phone_answered)::DOUBLE / sum(phone_attempts) AS p FROM phone_metrics)
SELECT s.client_id, s.phone, s.phone_attempts, s.phone_answered, prior.p AS prior_rate,
  (s.phone_answered + 10.0 * prior.p) / (s.phone_attempts + 10.0) AS smoothed_phone_rate,
  (s.client_answered + 10.0 * prior.p) / (s.client_attempts + 10.0) AS smoothed_client_rate
FROM scored s, prior"""

WILSON_BOUNDS_SQL = _S + """,
w AS (
  SELECT client_id, phone, phone_attempts, phone_answered, phone_attempts::DOUBLE AS n,
    phone_answered::DOUBLE / phone_attempts AS p, 1.96 * 1.96 AS z2
  FROM phone_metrics
)
SELECT client_id, phone, phone_attempts, phone_answered,
  greatest(0.0, (p + z2 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)) AS wilson_lower,
  least(1.0, (p + z2 / (2 * n) + 1.96 * sqrt(p * (1 - p) / n + z2 / (4 * n * n))) / (1 + z2 / n)) AS wilson_upper
FROM w"""

DECAYED_ANSWER_RATES_SQL = _S + f""",
d AS (
  SELECT client_id, phone, connected,
    pow(0.5, (epoch_us(TIMESTAMP '{DEFAULT_AS_OF}') - epoch_us(called_at)) / 86400000000.0 / 30.0) AS w
  FROM scoped
)
SELECT client_id, phone, sum(w) AS decayed_attempts, sum(CASE WHEN connected THEN w ELSE 0.0 END) AS decayed_answered,
  sum(CASE WHEN connected THEN w ELSE 0.0 END) / sum(w) AS decayed_answer_rate
FROM d GROUP BY client_id, phone"""

BEST_CALLING_HOUR_SQL = _S + """,
h AS (
  SELECT client_id, hour(called_at) AS hour, count(*) AS hour_attempts, count(*) FILTER (WHERE connected) AS hour_answered
  FROM scoped GROUP BY client_id, hour(called_at) HAVING count(*) >= 5
),
ranked_hours AS (
  SELECT *, hour_answered::DOUBLE / hour_attempts AS hour_answer_rate,
    row_number() OVER (PARTITION BY client_id ORDER BY round(hour_answered::DOUBLE / hour_attempts, 9) DESC,
                       hour_attempts DESC, hour ASC) AS rn
  FROM h
)
SELECT client_id, hour::INTEGER AS best_hour, hour_attempts, hour_answered, hour_answer_rate FROM ranked_hours WHERE rn = 1"""

HOURLY_ANSWER_RATES_SQL = _S + """
SELECT isodow(called_at)::INTEGER AS weekday, hour(called_at)::INTEGER AS hour, count(*) AS attempts,
  count(*) FILTER (WHERE connected) AS answered, count(*) FILTER (WHERE outcome = 'right_party') AS right_party,
  (count(*) FILTER (WHERE connected))::DOUBLE / count(*) AS answer_rate
FROM labelled GROUP BY 1, 2"""


def _scores_at(as_of: str, columns: str = "*", source: str = "call_attempts") -> str:
    """A subquery with the score table at ``as_of``."""
    return f"(SELECT {columns} FROM ({score_ctes(as_of=as_of, source=source)} SELECT * FROM contact_scores))"


_T0 = "2026-03-21 12:00:00"

GRADE_TRANSITIONS_SQL = f"""
WITH bb AS (SELECT client_id, grade FROM {_scores_at(_T0, "client_id, grade, phone_rank")} WHERE phone_rank = 1),
ab AS (SELECT client_id, grade FROM {_scores_at(DEFAULT_AS_OF, "client_id, grade, phone_rank")} WHERE phone_rank = 1)
SELECT coalesce(bb.grade, 'none') AS grade_before, coalesce(ab.grade, 'none') AS grade_after, count(*) AS clients
FROM bb FULL OUTER JOIN ab ON bb.client_id = ab.client_id
GROUP BY 1, 2"""

GRADE_DRIFT_SQL = f"""
WITH b AS {_scores_at(_T0, "grade")},
a AS {_scores_at(DEFAULT_AS_OF, "grade")},
g AS (SELECT * FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) t(grade)),
s AS (
  SELECT g.grade,
    (SELECT count(*) FROM b WHERE b.grade = g.grade)::DOUBLE / (SELECT count(*) FROM b) AS share_before,
    (SELECT count(*) FROM a WHERE a.grade = g.grade)::DOUBLE / (SELECT count(*) FROM a) AS share_after
  FROM g
),
t AS (
  SELECT *, (greatest(share_after, 0.0001) - greatest(share_before, 0.0001))
            * ln(greatest(share_after, 0.0001) / greatest(share_before, 0.0001)) AS psi_term
  FROM s
)
SELECT grade, share_before, share_after, psi_term, sum(psi_term) OVER () AS psi FROM t"""

SNAPSHOT_CHANGES_SQL = f"""
WITH b AS {_scores_at(_T0, "client_id, phone, grade")},
a AS {_scores_at(DEFAULT_AS_OF, "client_id, phone, grade")}
SELECT coalesce(a.client_id, b.client_id) AS client_id,
  CASE WHEN a.client_id IS NOT NULL THEN a.phone ELSE b.phone END AS phone,
  b.grade AS grade_before, a.grade AS grade_after,
  CASE WHEN b.client_id IS NULL THEN 'new' WHEN a.client_id IS NULL THEN 'dropped'
       WHEN a.grade < b.grade THEN 'upgraded' WHEN a.grade > b.grade THEN 'downgraded' ELSE 'same' END AS change
FROM b FULL OUTER JOIN a ON b.client_id = a.client_id AND b.phone IS NOT DISTINCT FROM a.phone"""


def _backfill_sql(first: str = "2026-04-01", last: str = "2026-04-21", time_of_day: str = "12:00:00") -> str:
    import datetime as _dt

    day = _dt.date.fromisoformat(first)
    end = _dt.date.fromisoformat(last)
    parts = []
    while day <= end:
        as_of = f"{day.isoformat()} {time_of_day}"
        parts.append(
            f"SELECT DATE '{day.isoformat()}' AS as_of_date, TIMESTAMP '{as_of}' AS as_of, * FROM {_scores_at(as_of)}"
        )
        day += _dt.timedelta(days=1)
    return "\nUNION ALL\n".join(parts)


SCORE_BACKFILL_SQL = _backfill_sql()

_DAILY_AS_OF = "2026-07-01 06:00:00"

DAILY_CONTACT_RUN_SQL = (
    _EXPORT_CTES
    + f""",
scores AS {_scores_at(_DAILY_AS_OF, source="merged")}
SELECT DATE '{_DAILY_AS_OF[:10]}' AS as_of_date, TIMESTAMP '{_DAILY_AS_OF}' AS as_of, * FROM scores"""
)

FACTOR_ANSWER_RATES_SQL = _S + f""",
judged AS (
  SELECT coalesce(connected, false) AS hit, called_at,
    max(called_at) OVER (PARTITION BY client_id, phone ORDER BY called_at
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS phone_latest,
    count(*) OVER (PARTITION BY client_id, phone ORDER BY called_at
      RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS phone_recent,
    max(called_at) OVER (PARTITION BY client_id ORDER BY called_at
      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS client_latest,
    count(*) OVER (PARTITION BY client_id ORDER BY called_at
      RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS client_recent
  FROM scoped
),
idle AS (
  SELECT *, date_diff('day', phone_latest, called_at) AS phone_idle, date_diff('day', client_latest, called_at) AS client_idle
  FROM judged
),
steps AS (
  SELECT 'phone_recency' AS factor, {_ladder_sql("phone_idle", DEFAULT_CONFIG.recency_steps, DEFAULT_CONFIG.recency_floor)} AS step, hit
  FROM idle WHERE phone_latest IS NOT NULL
  UNION ALL SELECT 'phone_fatigue', {_ladder_sql("phone_recent", DEFAULT_CONFIG.phone_fatigue_steps, DEFAULT_CONFIG.fatigue_floor)}, hit
  FROM idle WHERE phone_latest IS NOT NULL
  UNION ALL SELECT 'client_recency', {_ladder_sql("client_idle", DEFAULT_CONFIG.recency_steps, DEFAULT_CONFIG.recency_floor)}, hit
  FROM idle WHERE client_latest IS NOT NULL
  UNION ALL SELECT 'client_fatigue', {_ladder_sql("client_recent", DEFAULT_CONFIG.client_fatigue_steps, DEFAULT_CONFIG.fatigue_floor)}, hit
  FROM idle WHERE client_latest IS NOT NULL
)
SELECT factor, step::DOUBLE AS step, count(*) AS calls, count(*) FILTER (WHERE hit) AS answered,
  count(*) FILTER (WHERE hit)::DOUBLE / count(*) AS answer_rate
FROM steps GROUP BY factor, step"""
