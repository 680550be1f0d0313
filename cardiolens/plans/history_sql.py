"""Reference SQL (DuckDB dialect) for the jobs that follow exams, patients and predictions over time.

Written from the job definitions, as :mod:`cardiolens.plans.reference_sql` is; the tests compare.
"""

from __future__ import annotations

from cardiolens.plans.reference_sql import CODES, COHORT, EXAM_COLUMNS, LATEST, MEASURES, canon, num

_COMPARED = [c for c in EXAM_COLUMNS if c not in ("record_id", "loaded_at")]

VERSIONS = ("versions AS (SELECT *, lead(loaded_at) OVER (PARTITION BY record_id ORDER BY loaded_at) AS valid_to FROM "
            "(SELECT *, row_number() OVER (PARTITION BY record_id, loaded_at) AS _copy FROM heart_exams) WHERE _copy = 1)")

_CHANGED = " || ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER line THEN ['{c}'] ELSE CAST([] AS VARCHAR[]) END" for c in _COMPARED)

EXAM_VERSION_HISTORY_SQL = f"""
WITH {VERSIONS}
SELECT {", ".join(EXAM_COLUMNS)}, CAST(row_number() OVER line AS INTEGER) AS version, valid_to,
       CASE WHEN row_number() OVER line = 1 THEN CAST([] AS VARCHAR[]) ELSE {_CHANGED} END AS changed_columns
FROM versions WINDOW line AS (PARTITION BY record_id ORDER BY loaded_at)"""

REQUEST_PATIENT_HISTORY_SQL = f"""
WITH {VERSIONS}, requests AS (SELECT DISTINCT request_id, patient_id, exam_ts, received_at FROM scoring_requests),
known AS (
  SELECT r.request_id, v.record_id, v.target, r.exam_ts AS asked_ts, v.exam_ts,
         row_number() OVER (PARTITION BY r.request_id ORDER BY v.exam_ts DESC, v.record_id DESC) AS back
  FROM requests r JOIN versions v ON v.patient_id = r.patient_id AND v.exam_ts < r.exam_ts
   AND v.loaded_at <= r.received_at AND (v.valid_to IS NULL OR v.valid_to > r.received_at))
SELECT r.request_id, count(k.record_id) AS prior_exams, max(k.record_id) FILTER (back = 1) AS last_record_id,
       max(k.target) FILTER (back = 1) AS last_target,
       max((epoch_us(k.asked_ts) - epoch_us(k.exam_ts)) / 86400000000.0) FILTER (back = 1) AS days_since_last, max(k.target) AS worst_target
FROM requests r LEFT JOIN known k ON k.request_id = r.request_id GROUP BY r.request_id"""

_DIAGNOSED = LATEST + ", diagnosed AS (SELECT * FROM latest WHERE patient_id IS NOT NULL AND target IS NOT NULL)"

SEVERITY_TRANSITIONS_SQL = f"""
WITH {_DIAGNOSED}, pairs AS (
  SELECT patient_id, target AS from_target, lead(target) OVER line AS to_target,
         (epoch_us(lead(exam_ts) OVER line) - epoch_us(exam_ts)) / 86400000000.0 AS days
  FROM diagnosed WINDOW line AS (PARTITION BY patient_id ORDER BY exam_ts, record_id))
SELECT from_target, to_target, count(*) AS pairs, count(DISTINCT patient_id) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY from_target) AS share, avg(days) AS mean_days
FROM pairs WHERE to_target IS NOT NULL GROUP BY from_target, to_target"""

DISEASE_FREE_SURVIVAL_SQL = f"""
WITH {_DIAGNOSED}, firsts AS (
  SELECT patient_id, arg_min(target, (exam_ts, record_id)) AS first_target, min(exam_ts) AS first_ts,
         min(exam_ts) FILTER (target > 0) AS ill_ts, max(exam_ts) AS last_ts FROM diagnosed GROUP BY patient_id),
followed AS (SELECT (epoch_us(coalesce(ill_ts, last_ts)) - epoch_us(first_ts)) // 86400000000 AS day, ill_ts IS NOT NULL AS ill
             FROM firsts WHERE first_target = 0),
days AS (SELECT d.day, (SELECT count(*) FROM followed f WHERE f.day >= d.day) AS at_risk,
                (SELECT count(*) FROM followed f WHERE f.day = d.day AND f.ill) AS events FROM (SELECT DISTINCT day FROM followed WHERE ill) d)
SELECT CAST(day AS INTEGER) AS day, at_risk, events, product(1 - events / at_risk) OVER (ORDER BY day) AS survival FROM days"""

PENDING_DIAGNOSIS_WORKLIST_SQL = f"""
WITH {LATEST}, scored AS (
  SELECT record_id, model_name, 1 - probability[1] AS risk, row_number() OVER (PARTITION BY record_id ORDER BY scored_at DESC, pred_id DESC) AS back
  FROM prediction_log WHERE len(probability) = 5 AND len(list_filter(probability, lambda x: x IS NOT NULL AND NOT isnan(x))) = 5)
SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY risk DESC NULLS LAST, exam_ts, record_id) AS INTEGER) AS position,
       record_id, patient_id, exam_ts, model_name, risk
FROM latest LEFT JOIN (SELECT * FROM scored WHERE back = 1) USING (record_id) WHERE target IS NULL"""

_VALUES = {**{c: canon(c) for c in ("cp", "thal", "slope")}, **{c: c for c in MEASURES}}

RESCORE_WORKLIST_SQL = f"""
WITH {VERSIONS}, valued AS (SELECT record_id, loaded_at, valid_to, {", ".join(f"{v} AS {c}" for c, v in _VALUES.items())} FROM versions),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id, model_name ORDER BY scored_at DESC, pred_id DESC) AS back
           FROM prediction_log) WHERE back = 1),
compared AS (
  SELECT p.pred_id, p.record_id, p.model_name, p.scored_at, n.loaded_at AS corrected_at,
         {" || ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN ['{c}'] ELSE CAST([] AS VARCHAR[]) END" for c in _VALUES)} AS changed_columns
  FROM newest p JOIN valued o ON o.record_id = p.record_id AND o.loaded_at <= p.scored_at AND (o.valid_to IS NULL OR o.valid_to > p.scored_at)
  JOIN valued n ON n.record_id = p.record_id AND n.valid_to IS NULL)
SELECT * FROM compared WHERE len(changed_columns) > 0"""


def _long(table: str, *keys: str, read: bool) -> str:
    return " UNION ALL ".join(f"SELECT {', '.join([*keys, ''])}'{c}' AS column_name, CAST({num(c) if read and c in CODES else c} AS DOUBLE) AS value FROM {table}"
                              for c in (*CODES, *MEASURES))


REQUEST_FEATURE_DRIFT_SQL = f"""
WITH {COHORT}, base AS ({_long("cohort", read=False)}),
requests AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS _copy FROM scoring_requests) WHERE _copy = 1),
asked AS ({_long("requests", "CAST(date_trunc('month', received_at) AS DATE) AS month", read=True)}),
known AS (SELECT * FROM asked WHERE value IS NOT NULL AND NOT isnan(value)),
months AS (SELECT month, column_name, count(*) AS requests, count(*) FILTER (value IS NULL OR isnan(value)) AS missing FROM asked GROUP BY ALL),
every_value AS (SELECT DISTINCT m.month, m.column_name, v.value FROM months m
                JOIN (SELECT column_name, value FROM base UNION SELECT column_name, value FROM known) v USING (column_name)),
base_n AS (SELECT column_name, value, count(*) AS n FROM base GROUP BY ALL), month_n AS (SELECT month, column_name, value, count(*) AS n FROM known GROUP BY ALL),
shares AS (SELECT e.month, e.column_name, e.value,
             coalesce(b.n, 0) / sum(b.n) OVER (PARTITION BY e.month, e.column_name) AS p, coalesce(k.n, 0) / sum(k.n) OVER (PARTITION BY e.month, e.column_name) AS q
           FROM every_value e LEFT JOIN base_n b USING (column_name, value) LEFT JOIN month_n k USING (month, column_name, value)),
steps AS (SELECT *, sum(p - q) OVER (PARTITION BY month, column_name ORDER BY value) AS apart FROM shares),
distances AS (SELECT month, column_name, CASE WHEN column_name IN {tuple(MEASURES)} THEN max(abs(apart)) ELSE sum(abs(p - q)) / 2 END AS distance
              FROM steps GROUP BY month, column_name)
SELECT month, column_name, requests, missing, distance FROM months LEFT JOIN distances USING (month, column_name)"""

STREAM_PREDICTION_FEEDBACK_SQL = f"""
WITH {LATEST}
SELECT pred_id, record_id, model_name, predicted, scored_at, target, loaded_at AS diagnosed_at, predicted = target AS correct
FROM prediction_log JOIN latest USING (record_id) WHERE target IS NOT NULL"""
