"""Reference SQL (DuckDB dialect) stating what each job returns, as an independent check.

Each constant is one self-contained query over the tables registered as views under
their own names (``heart_exams``, ``prediction_log``, ...). They are written from the
job definitions, not from the Spark code, and the test suite compares every job with its
constant. The shared pieces (canonical codes, the clean cohort, the keyed split) are
built once below so every query states them identically.
"""

from __future__ import annotations

CODES = ("sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal")
MEASURES = ("age", "trestbps", "chol", "thalach", "oldpeak")
CLINICAL = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang",
            "oldpeak", "slope", "ca", "thal")
EXAM_COLUMNS = ("record_id", "patient_id", "site_id", "source", "exam_ts", "loaded_at", "age",
                "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak",
                "slope", "ca", "thal", "target", "note")
EXAM_DOUBLES = ("age", "trestbps", "chol", "thalach", "oldpeak")
EXAM_TYPES = {"record_id": "bigint", "patient_id": "bigint", "site_id": "int", "source": "string",
              "exam_ts": "timestamp", "loaded_at": "timestamp", "target": "int", "note": "string",
              **{c: "double" for c in EXAM_DOUBLES}, **{c: "string" for c in CODES}}
NUMBER = "[+-]?[0-9]+([.][0-9]*)?"


def canon(c: str) -> str:
    """Canonical code of a text column."""
    t = f"trim({c})"
    digits = f"(CASE WHEN ltrim(regexp_extract({t}, '^[+-]?([0-9]+)', 1), '0') = '' THEN '0' " \
             f"ELSE ltrim(regexp_extract({t}, '^[+-]?([0-9]+)', 1), '0') END)"
    frac = f"rtrim(regexp_extract({t}, '[.]([0-9]*)$', 1), '0')"
    body = f"(CASE WHEN {frac} = '' THEN {digits} ELSE {digits} || '.' || {frac} END)"
    return (f"(CASE WHEN {t} IS NULL OR {t} IN ('', '?') THEN NULL "
            f"WHEN regexp_full_match({t}, '{NUMBER}') THEN "
            f"(CASE WHEN {t} LIKE '-%' AND {body} <> '0' THEN '-' || {body} ELSE {body} END) "
            f"ELSE {t} END)")


def num(c: str) -> str:
    """A text code read as a number, NULL unless it is a decimal number."""
    return f"(CASE WHEN regexp_full_match(trim({c}), '{NUMBER}') THEN CAST(trim({c}) AS DOUBLE) END)"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))"


LATEST = ("latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
          "(PARTITION BY record_id ORDER BY loaded_at DESC) AS _rn FROM heart_exams) WHERE _rn = 1)")

COHORT = (LATEST + ", cohort AS (SELECT record_id, site_id, exam_ts, "
          + ", ".join(MEASURES) + ", " + ", ".join(f"{num(c)} AS {c}" for c in CODES)
          + ", target, " + ", ".join(f"{canon(c)} AS {c}_code" for c in CODES)
          + " FROM latest WHERE target IS NOT NULL AND "
          + " AND ".join(f"{num(c)} IS NOT NULL" for c in CODES) + " AND "
          + " AND ".join(f"NOT {_missing(c)}" for c in MEASURES) + ")")

BUCKET = "CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS INTEGER)"

SPLIT = (COHORT + f", split_cohort AS (SELECT *, {BUCKET} AS bucket, "
         f"CASE WHEN {BUCKET} < 8000 THEN 'train' ELSE 'test' END AS split FROM cohort)")

COMPLETE_EXAM = " AND ".join(
    [f"{c} IS NOT NULL" for c in CLINICAL + ("target",)] + [f"NOT isnan({c})" for c in MEASURES])


def _domain(c: str) -> str:
    return f"(SELECT code FROM code_domains WHERE column_name = '{c}' AND NOT is_fallback)"


def _fallback(c: str) -> str:
    return f"(SELECT min(code) FROM code_domains WHERE column_name = '{c}' AND is_fallback)"


PREDICTOR_COLUMNS_SQL = ("SELECT record_id, cp, thal, slope, age, trestbps, chol, thalach, "
                         "oldpeak, target FROM heart_exams")

NULL_INDICATOR_FLAGS_SQL = "SELECT record_id, loaded_at, " + ", ".join(
    f"CAST({c} IS NULL AS INTEGER) AS {c}_null" for c in EXAM_COLUMNS
    if c not in ("record_id", "loaded_at")) + " FROM heart_exams"

COMPLETE_EXAMS_SQL = f"SELECT * FROM heart_exams WHERE {COMPLETE_EXAM}"

NUMERIC_CAST_SQL = ("SELECT record_id, loaded_at, " + ", ".join(MEASURES) + ", "
                    + ", ".join(f"{num(c)} AS {c}" for c in CODES)
                    + ", CAST(target AS DOUBLE) AS target FROM heart_exams")

LABEL_COLUMN_SQL = "SELECT record_id, loaded_at, target, CAST(target AS DOUBLE) AS label FROM heart_exams"

CATEGORY_STANDARDIZE_SQL = ("SELECT record_id, loaded_at, "
                            + ", ".join(f"{canon(c)} AS {c}" for c in CODES) + " FROM heart_exams")

_FALLBACK_COLS = ("cp", "restecg", "slope", "ca", "thal")
CATEGORY_FALLBACK_SQL = (
    "SELECT record_id, loaded_at, "
    + ", ".join(f"CASE WHEN {canon(c)} IN {_domain(c)} THEN {canon(c)} ELSE {_fallback(c)} END AS {c}"
                for c in _FALLBACK_COLS)
    + ", CAST(" + " + ".join(f"(CASE WHEN {canon(c)} IN {_domain(c)} THEN 0 ELSE 1 END)"
                             for c in _FALLBACK_COLS) + " AS INTEGER) AS replaced FROM heart_exams")


def _null_audit_rows(stage: str, source: str) -> str:
    parts = []
    for c in EXAM_COLUMNS:
        nan = f"count(*) FILTER (WHERE isnan({c}))" if c in EXAM_DOUBLES else "0"
        parts.append(f"SELECT '{stage}' AS stage, '{c}' AS column_name, '{EXAM_TYPES[c]}' AS data_type, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, CAST({nan} AS BIGINT) AS nan_count "
                     f"FROM {source}")
    return " UNION ALL ".join(parts)


NULL_AUDIT_SQL = (f"WITH clean AS (SELECT * FROM heart_exams WHERE {COMPLETE_EXAM}) "
                  + _null_audit_rows("raw", "heart_exams") + " UNION ALL "
                  + _null_audit_rows("clean", "clean"))

_ALL_NULLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in EXAM_COLUMNS)
TOTAL_MISSING_SQL = (f"WITH clean AS (SELECT * FROM heart_exams WHERE {COMPLETE_EXAM}) "
                     f"SELECT 'raw' AS stage, CAST({_ALL_NULLS} AS BIGINT) AS total_missing_values FROM heart_exams "
                     f"UNION ALL SELECT 'clean', CAST({_ALL_NULLS} AS BIGINT) FROM clean")

KEYED_SPLIT_SQL = f"WITH {SPLIT} SELECT record_id, bucket, split FROM split_cohort"

SPLIT_CLASS_COUNTS_SQL = (f"WITH {SPLIT} SELECT split, target, count(*) AS n FROM split_cohort "
                          "GROUP BY split, target")

SUMMARY_STATISTICS_SQL = f"WITH {COHORT} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, round_even(avg({c}), 2) AS mean, "
    f"round_even(stddev_samp({c}), 2) AS stddev, round_even(min({c}), 2) AS min, "
    f"round_even(max({c}), 2) AS max FROM cohort" for c in CLINICAL + ("target",))

CLASS_MEANS_SQL = (f"WITH {COHORT} SELECT target, count(*) AS n, "
                   + ", ".join(f"avg({c}) AS {c}" for c in CLINICAL) + " FROM cohort GROUP BY target")

CLASS_MOMENTS_SQL = f"WITH {COHORT} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, target, count(*) AS n, avg({c}) AS mean, var_pop({c}) AS variance "
    f"FROM cohort GROUP BY target" for c in MEASURES)

CONTINGENCY_TABLE_SQL = (
    f"WITH {COHORT}, cells AS (SELECT sex, target, count(*) AS o FROM cohort GROUP BY sex, target), "
    "r AS (SELECT sex, sum(o) AS rt FROM cells GROUP BY sex), "
    "k AS (SELECT target, sum(o) AS ct FROM cells GROUP BY target), "
    "n AS (SELECT sum(o) AS total FROM cells) "
    "SELECT r.sex, k.target, CAST(coalesce(cells.o, 0) AS BIGINT) AS observed, "
    "r.rt * k.ct / n.total AS expected FROM r CROSS JOIN k CROSS JOIN n "
    "LEFT JOIN cells ON cells.sex = r.sex AND cells.target = k.target")


def _chi_upper(stat: str, dof: str) -> str:
    """Upper chi-square tail for an even number of degrees of freedom (finite sum)."""
    dof = f"({dof})"
    return (f"(CASE WHEN {dof} = 0 THEN 1.0 WHEN {dof} % 2 = 0 THEN list_sum(list_transform("
            f"range(CAST({dof} / 2 AS BIGINT)), lambda i: exp(-({stat}) / 2 + i * ln(({stat}) / 2) "
            f"- lgamma(i + 1)))) END)")


def _chi_square(row_expr: str, source: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    gj = (lambda a, b: f" AND {a}.{group} = {b}.{group}") if group else (lambda a, b: "")
    return (
        f"cells AS (SELECT {g}{row_expr} AS rv, target AS cv, count(*) AS o FROM {source} GROUP BY ALL), "
        f"r AS (SELECT {g}rv, sum(o) AS rt FROM cells GROUP BY ALL), "
        f"k AS (SELECT {g}cv, sum(o) AS ct FROM cells GROUP BY ALL), "
        f"n AS (SELECT {g}sum(o) AS total, count(DISTINCT rv) AS nr, count(DISTINCT cv) AS nk FROM cells GROUP BY ALL), "
        f"grid AS (SELECT {'r.' + group + ', ' if group else ''}r.rv, k.cv, r.rt * k.ct / n.total AS e, "
        f"coalesce(cells.o, 0) AS o, (n.nr - 1) * (n.nk - 1) AS dof FROM r JOIN k ON TRUE{gj('k', 'r')} "
        f"JOIN n ON TRUE{gj('n', 'r')} LEFT JOIN cells ON cells.rv = r.rv AND cells.cv = k.cv{gj('cells', 'r')}), "
        f"stats AS (SELECT {g}CASE WHEN max(dof) = 0 THEN 0.0 ELSE sum(pow(abs(o - e) - CASE WHEN dof = 1 "
        f"THEN least(0.5, abs(o - e)) ELSE 0 END, 2) / e) END AS statistic, CAST(max(dof) AS BIGINT) AS dof "
        f"FROM grid GROUP BY ALL)")


CHI_SQUARE_TEST_SQL = (f"WITH {COHORT}, " + _chi_square("sex", "cohort", None)
                       + f" SELECT statistic, dof, {_chi_upper('statistic', 'dof')} AS p_value FROM stats")

CHI_SQUARE_ALL_CODES_SQL = (
    f"WITH {COHORT}, long AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, target FROM cohort" for c in CODES)
    + "), " + _chi_square("value", "long", "column_name")
    + f" SELECT column_name, statistic, dof, {_chi_upper('statistic', 'dof')} AS p_value FROM stats")


def _f_upper(ssb: str, ssw: str, df1: str, df2: str) -> str:
    """Upper F tail for an even numerator df: I_x(df2/2, df1/2) as a finite sum."""
    x = f"(({ssw}) / (({ssw}) + ({ssb})))"
    a = f"(({df2}) / 2.0)"
    df1 = f"({df1})"
    return (f"(CASE WHEN {df1} % 2 = 0 THEN list_sum(list_transform(range(CAST({df1} / 2 AS BIGINT)), "
            f"lambda j: exp({a} * ln({x}) + j * ln(1 - {x}) + lgamma({a} + j) - lgamma({a}) - lgamma(j + 1)))) END)")


def _anova(cols) -> str:
    moments = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, target, count(*) AS n, avg({c}) AS m, var_pop({c}) AS v "
        f"FROM cohort GROUP BY target" for c in cols)
    return (f"mo AS ({moments}), tot AS (SELECT column_name, sum(n) AS big_n, count(*) AS k, "
            f"sum(n * m) / sum(n) AS grand FROM mo GROUP BY column_name), "
            f"ss AS (SELECT mo.column_name, any_value(big_n) AS big_n, any_value(k) AS k, "
            f"sum(n * pow(m - grand, 2)) AS ssb, sum(n * v) AS ssw FROM mo JOIN tot USING (column_name) "
            f"GROUP BY mo.column_name)")


_ANOVA_SELECT = (
    "CAST(k - 1 AS BIGINT) AS df_between, CAST(big_n - k AS BIGINT) AS df_within, "
    "CASE WHEN k < 2 OR big_n = k THEN NULL WHEN ssw = 0 AND ssb > 0 THEN 'Infinity'::DOUBLE "
    "WHEN ssw = 0 THEN NULL ELSE (ssb / (k - 1)) / (ssw / (big_n - k)) END AS f_stat, "
    "CASE WHEN k < 2 OR big_n = k THEN NULL WHEN ssw = 0 AND ssb > 0 THEN 0.0 WHEN ssw = 0 THEN NULL ELSE "
    + _f_upper("ssb", "ssw", "k - 1", "big_n - k") + " END AS p_value")

ANOVA_TEST_SQL = f"WITH {COHORT}, {_anova(['age'])} SELECT {_ANOVA_SELECT} FROM ss"
ANOVA_ALL_MEASURES_SQL = f"WITH {COHORT}, {_anova(MEASURES)} SELECT column_name, {_ANOVA_SELECT} FROM ss"

TUKEY_PAIRWISE_MEANS_SQL = (
    f"WITH {COHORT}, g AS (SELECT target, count(*) AS n, avg(age) AS m, var_pop(age) AS v FROM cohort GROUP BY target), "
    "t AS (SELECT sum(n) AS big_n, count(*) AS k, sum(n * v) AS ssw FROM g) "
    "SELECT CAST(a.target AS INTEGER) AS class_a, CAST(b.target AS INTEGER) AS class_b, a.n AS n_a, b.n AS n_b, "
    "b.m - a.m AS mean_diff, sqrt(t.ssw / (t.big_n - t.k) / 2 * (1.0 / a.n + 1.0 / b.n)) AS se, "
    "CASE WHEN sqrt(t.ssw / (t.big_n - t.k) / 2 * (1.0 / a.n + 1.0 / b.n)) > 0 THEN abs(b.m - a.m) / "
    "sqrt(t.ssw / (t.big_n - t.k) / 2 * (1.0 / a.n + 1.0 / b.n)) END AS q, CAST(t.big_n - t.k AS BIGINT) AS df_within "
    "FROM g a JOIN g b ON a.target < b.target CROSS JOIN t")

_ALL = CLINICAL + ("target",)
CORRELATION_MATRIX_SQL = f"WITH {COHORT} " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) = 0 OR var_pop({b}) = 0 THEN NULL "
    f"{'ELSE 1.0' if a == b else f'ELSE corr({a}, {b})'} END AS r FROM cohort" for a in _ALL for b in _ALL)

_HIST = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM cohort" for c in MEASURES)
VALUE_HISTOGRAM_SQL = (
    f"WITH {COHORT}, long AS ({_HIST}), "
    "rng AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo, "
    "CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM long GROUP BY column_name), "
    "edges AS (SELECT column_name, b AS bin, lo + (b - 1) * ((hi - lo) / 20.0) AS lower, "
    "CASE WHEN b = 20 THEN hi ELSE lo + b * ((hi - lo) / 20.0) END AS upper FROM rng, range(1, 21) t(b)), "
    "placed AS (SELECT e.column_name, e.bin FROM long l JOIN edges e ON e.column_name = l.column_name "
    "AND l.value >= e.lower AND (l.value < e.upper OR (e.bin = 20 AND l.value <= e.upper))) "
    "SELECT e.column_name, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, "
    "(SELECT count(*) FROM placed p WHERE p.column_name = e.column_name AND p.bin = e.bin) AS n FROM edges e")

DENSITY_CURVE_SQL = (
    f"WITH {COHORT}, long AS ({_HIST}), "
    "st AS (SELECT column_name, count(*) AS n, min(value) AS a, max(value) AS b, stddev_samp(value) AS s "
    "FROM long GROUP BY column_name HAVING stddev_samp(value) > 0), "
    "grid AS (SELECT column_name, i, a + i * (b - a) / 199.0 AS x, n, a, b, s * pow(n, -0.2) AS h FROM st, range(0, 200) t(i)) "
    "SELECT g.column_name, CAST(g.i AS INTEGER) AS grid_index, g.x, "
    "sum(exp(-0.5 * pow((g.x - l.value) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density, "
    "sum(exp(-0.5 * pow((g.x - l.value) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) * g.n * (g.b - g.a) / 20.0 AS scaled_count "
    "FROM grid g JOIN long l ON l.column_name = g.column_name GROUP BY g.column_name, g.i, g.x, g.n, g.h, g.a, g.b")

_BOX = " UNION ALL ".join(
    f"SELECT record_id, '{c}' AS column_name, target, {c} AS value FROM cohort" for c in ("trestbps", "chol", "thalach"))
_QUART = ("q AS (SELECT column_name, target, count(*) AS n, quantile_cont(value, 0.25) AS q1, "
          "quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY column_name, target), "
          "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)")
BOX_STATISTICS_SQL = (
    f"WITH {COHORT}, long AS ({_BOX}), {_QUART} "
    "SELECT f.column_name, f.target, f.n, f.q1, f.median, f.q3, "
    "least(f.q1, min(l.value) FILTER (WHERE l.value >= f.lo)) AS whisker_low, "
    "greatest(f.q3, max(l.value) FILTER (WHERE l.value <= f.hi)) AS whisker_high "
    "FROM f JOIN long l ON l.column_name = f.column_name AND l.target = f.target "
    "GROUP BY f.column_name, f.target, f.n, f.q1, f.median, f.q3")
BOX_OUTLIER_ROWS_SQL = (
    f"WITH {COHORT}, long AS ({_BOX}), {_QUART} "
    "SELECT l.record_id, l.column_name, l.target, l.value, CASE WHEN l.value < f.lo THEN 'low' ELSE 'high' END AS side "
    "FROM long l JOIN f ON l.column_name = f.column_name AND l.target = f.target WHERE l.value < f.lo OR l.value > f.hi")

PREVIEW_ROWS_SQL = (f"WITH {COHORT} SELECT record_id, " + ", ".join(
    f"CAST({c} AS DOUBLE) AS {c}" for c in _ALL) + " FROM cohort ORDER BY record_id LIMIT 5")

_EXPORT = ("record_id", "site_id", "exam_ts", "exam_year", *MEASURES, *CODES, "target")
CLEAN_COHORT_EXPORT_SQL = (f"WITH {COHORT} SELECT record_id, site_id, exam_ts, "
                           "CAST(year(timezone('UTC', exam_ts)) AS INTEGER) AS exam_year, "
                           + ", ".join(MEASURES) + ", " + ", ".join(f"{c}_code AS {c}" for c in CODES)
                           + ", target FROM cohort")

EXAM_UPSERT_SQL = f"WITH {LATEST} SELECT * FROM latest"

SITE_PROFILE_SQL = (
    f"WITH {LATEST}, v AS (SELECT *, (target IS NOT NULL AND "
    + " AND ".join(f"{num(c)} IS NOT NULL" for c in CODES) + " AND "
    + " AND ".join(f"NOT {_missing(c)}" for c in MEASURES) + ") AS ok FROM latest) "
    "SELECT v.site_id, s.site_code, count(*) AS records, count(*) FILTER (WHERE ok) AS complete, "
    "avg(age) FILTER (WHERE ok) AS mean_age, avg(chol) FILTER (WHERE ok) AS mean_chol, "
    "avg(CASE WHEN target > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE ok) AS disease_share "
    "FROM v LEFT JOIN sites s ON s.site_id = v.site_id GROUP BY v.site_id, s.site_code")

_LATE = "(epoch_us(loaded_at) - epoch_us(exam_ts)) > 86400000000"
MONTHLY_INTAKE_COUNTS_SQL = (
    "SELECT CAST(date_trunc('month', timezone('UTC', exam_ts)) AS DATE) AS month, site_id, count(*) AS rows, "
    f"count(DISTINCT record_id) AS records, count(*) FILTER (WHERE {_LATE}) AS late_rows "
    "FROM heart_exams GROUP BY ALL")

LATE_ARRIVAL_AUDIT_SQL = (
    f"SELECT site_id, count(*) AS rows, count(*) FILTER (WHERE {_LATE}) AS late_rows, "
    f"count(*) FILTER (WHERE {_LATE}) / count(*) AS late_share, "
    "max((epoch_us(loaded_at) - epoch_us(exam_ts)) / 3600000000.0) AS max_delay_hours FROM heart_exams GROUP BY site_id")

CATEGORY_SPELLING_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS n, any_value({canon(c)}) AS canonical, "
    f"coalesce(any_value({canon(c)}) IN {_domain(c)}, false) AS allowed FROM heart_exams GROUP BY {c}"
    for c in CODES)

_REQ = "requests AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests)"
SCORING_REQUEST_VALIDATION_SQL = (
    f"WITH {_REQ}, r AS (SELECT request_id, CASE "
    + "WHEN " + " OR ".join(_missing(c) for c in MEASURES) + " THEN 'missing_measure' "
    + "WHEN " + " OR ".join(f"{canon(c)} IS NULL" for c in CODES) + " THEN 'missing_code' "
    + "WHEN " + " OR ".join(f"{canon(c)} NOT IN {_domain(c)}" for c in CODES) + " THEN 'bad_code' "
    + "END AS reason FROM requests) SELECT request_id, CASE WHEN reason IS NULL THEN 'valid' "
    "ELSE 'quarantined' END AS status, reason FROM r")

CATEGORY_DRIFT_BY_MONTH_SQL = f"WITH {_REQ} " + " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month, '{c}' AS column_name, "
    f"count(*) AS requests, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} IS DISTINCT FROM {canon(c)}) AS non_canonical, "
    f"count(*) FILTER (WHERE {canon(c)} IS NULL OR {canon(c)} NOT IN {_domain(c)}) AS unexpected "
    f"FROM requests GROUP BY 1" for c in CODES)

_SCORED = (f"{LATEST}, scored AS (SELECT p.*, CAST(l.target AS DOUBLE) AS label FROM prediction_log p "
           "JOIN latest l USING (record_id) WHERE p.predicted IS NOT NULL AND l.target IS NOT NULL)")
_PER_CLASS = (
    "lab AS (SELECT model_name, label AS class, count(*) AS support, count(*) FILTER (WHERE predicted = label) AS correct "
    "FROM scored GROUP BY ALL), pre AS (SELECT model_name, predicted AS class, count(*) AS predicted FROM scored GROUP BY ALL), "
    "pc AS (SELECT coalesce(lab.model_name, pre.model_name) AS model_name, coalesce(lab.class, pre.class) AS class, "
    "coalesce(support, 0) AS support, coalesce(predicted, 0) AS predicted, coalesce(correct, 0) AS correct "
    "FROM lab FULL JOIN pre ON lab.model_name = pre.model_name AND lab.class = pre.class)")
_WEIGHTED = (
    "w AS (SELECT model_name, sum(support) AS n, sum(correct) / sum(support) AS accuracy, "
    "sum(support * CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END) / sum(support) AS f1, "
    "sum(support * p) / sum(support) AS precision, sum(support * r) / sum(support) AS recall "
    "FROM (SELECT *, CASE WHEN predicted > 0 THEN correct / predicted ELSE 0 END AS p, correct / support AS r "
    "FROM pc WHERE support > 0) GROUP BY model_name)")
_METRICS = f"{_SCORED}, {_PER_CLASS}, {_WEIGHTED}"

PREDICTION_ACCURACY_SQL = f"WITH {_METRICS} SELECT model_name, CAST(n AS BIGINT) AS n, accuracy FROM w"
WEIGHTED_F1_SQL = f"WITH {_METRICS} SELECT model_name, CAST(n AS BIGINT) AS n, f1 FROM w"
WEIGHTED_PRECISION_SQL = f"WITH {_METRICS} SELECT model_name, CAST(n AS BIGINT) AS n, precision FROM w"
WEIGHTED_RECALL_SQL = f"WITH {_METRICS} SELECT model_name, CAST(n AS BIGINT) AS n, recall FROM w"
MODEL_METRIC_COMPARISON_SQL = (f"WITH {_METRICS} SELECT model_name, CAST(n AS BIGINT) AS n, accuracy, f1, "
                               "precision, recall FROM w")
PER_CLASS_METRICS_SQL = (
    f"WITH {_SCORED}, {_PER_CLASS} SELECT model_name, class, CAST(support AS BIGINT) AS support, "
    "CAST(predicted AS BIGINT) AS predicted, CAST(correct AS BIGINT) AS correct, "
    "CASE WHEN predicted > 0 THEN correct / predicted END AS precision, "
    "CASE WHEN support > 0 THEN correct / support END AS recall, "
    "CASE WHEN predicted > 0 AND support > 0 THEN CASE WHEN correct > 0 THEN "
    "2 * (correct / predicted) * (correct / support) / ((correct / predicted) + (correct / support)) ELSE 0.0 END END AS f1 "
    "FROM pc")
CONFUSION_COUNTS_SQL = (
    f"WITH {_SCORED}, k AS (SELECT DISTINCT model_name, label AS c FROM scored UNION "
    "SELECT DISTINCT model_name, predicted FROM scored), "
    "cells AS (SELECT model_name, label, predicted, count(*) AS n FROM scored GROUP BY ALL) "
    "SELECT a.model_name, a.c AS label, b.c AS prediction, CAST(coalesce(cells.n, 0) AS BIGINT) AS n "
    "FROM k a JOIN k b ON a.model_name = b.model_name LEFT JOIN cells ON cells.model_name = a.model_name "
    "AND cells.label = a.c AND cells.predicted = b.c")
MONTHLY_MODEL_ACCURACY_SQL = (
    f"WITH {_SCORED} SELECT model_name, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month, "
    "count(*) AS n, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS accuracy FROM scored GROUP BY ALL")

_SCORES = (f"{LATEST}, sc AS (SELECT p.model_name, 1 - p.probability[1] AS score, l.target > 0 AS positive "
           "FROM prediction_log p JOIN latest l USING (record_id) WHERE l.target IS NOT NULL "
           "AND p.probability IS NOT NULL AND len(p.probability) = 5 "
           "AND list_count(p.probability) = 5)")
DISEASE_ROC_AUC_SQL = (
    f"WITH {_SCORES}, d AS (SELECT model_name, score, count(*) FILTER (WHERE positive) AS pos, "
    "count(*) FILTER (WHERE NOT positive) AS neg FROM sc GROUP BY ALL), "
    "c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING), 0) AS below FROM d) "
    "SELECT model_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives, "
    "CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc "
    "FROM c GROUP BY model_name")
ROC_CURVE_POINTS_SQL = (
    f"WITH {_SCORES}, d AS (SELECT model_name, score, count(*) FILTER (WHERE positive) AS pos, "
    "count(*) FILTER (WHERE NOT positive) AS neg FROM sc GROUP BY ALL), "
    "c AS (SELECT *, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp, "
    "sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp, "
    "sum(pos) OVER (PARTITION BY model_name) AS big_p, sum(neg) OVER (PARTITION BY model_name) AS big_q FROM d) "
    "SELECT model_name, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, "
    "CASE WHEN big_p > 0 AND big_q > 0 THEN tp / big_p END AS tpr, "
    "CASE WHEN big_p > 0 AND big_q > 0 THEN fp / big_q END AS fpr FROM c")
CALIBRATION_TABLE_SQL = (
    f"WITH {_SCORES} SELECT model_name, CAST(least(greatest(floor(10 * score), 0), 9) AS INTEGER) AS bin, "
    "count(*) AS n, avg(score) AS mean_score, avg(CASE WHEN positive THEN 1.0 ELSE 0.0 END) AS observed_rate "
    "FROM sc GROUP BY ALL")

MODEL_AGREEMENT_SQL = (
    "WITH cur AS (SELECT record_id, model_name, arg_max(predicted, (scored_at, pred_id)) AS predicted "
    "FROM prediction_log WHERE predicted IS NOT NULL GROUP BY ALL) "
    "SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared, "
    "count(*) FILTER (WHERE a.predicted = b.predicted) AS agree, "
    "count(*) FILTER (WHERE a.predicted = b.predicted) / count(*) AS agreement "
    "FROM cur a JOIN cur b ON a.record_id = b.record_id AND a.model_name < b.model_name GROUP BY ALL")

PREDICTION_LOG_VALIDATION_SQL = (
    "SELECT pred_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM ("
    "SELECT pred_id, CASE WHEN predicted IS NULL THEN 'no_prediction' "
    "WHEN probability IS NULL OR list_count(probability) < len(probability) THEN 'no_probability' "
    "WHEN len(probability) <> 5 THEN 'wrong_length' "
    "WHEN abs(list_sum(probability) - 1) > 0.001 THEN 'bad_sum' "
    "WHEN predicted <> list_position(probability, list_max(probability)) - 1 THEN 'argmax_mismatch' "
    "END AS reason FROM prediction_log)")

_LINES = ("ln AS (SELECT file_name, line_no, any_value(line) AS raw, count(*) AS copies FROM intake_lines GROUP BY ALL), "
          "cl AS (SELECT *, CASE WHEN starts_with(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS text FROM "
          "(SELECT *, CASE WHEN ends_with(raw, chr(13)) THEN substr(raw, 1, length(raw) - 1) ELSE raw END AS t0 FROM ln)), "
          "fl AS (SELECT *, list_transform(string_split(text, ','), lambda f: trim(f)) AS t FROM cl), "
          "vl AS (SELECT *, list_transform(t, lambda f: CASE WHEN f IN ('', '?') THEN NULL ELSE f END) AS v FROM fl), "
          f"nl AS (SELECT *, list_transform(v, lambda f: CASE WHEN regexp_full_match(f, '{NUMBER}') THEN CAST(f AS DOUBLE) END) AS x FROM vl), "
          "kd AS (SELECT *, CASE WHEN trim(text) = '' THEN 'blank' WHEN lower(t[1]) = 'age' THEN 'header' "
          "WHEN len(t) <> 14 OR list_count(v) <> list_count(x) OR "
          + " OR ".join(f"coalesce(x[{i}] <> floor(x[{i}]) OR x[{i}] < -2147483648 OR x[{i}] > 2147483647, false)"
                        for i in (2, 3, 6, 7, 9, 11, 12, 13, 14))
          + " THEN 'rejected' ELSE 'accepted' END AS kind FROM nl)")
INGEST_REJECT_SUMMARY_SQL = (
    f"WITH {_LINES} SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines, "
    "count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'accepted') AS accepted, "
    "count(*) FILTER (WHERE kind = 'rejected') AS rejected, max(copies) > 1 AS landed_twice FROM kd GROUP BY file_name")
_INT_FIELDS = {"sex": 2, "cp": 3, "fbs": 6, "restecg": 7, "exang": 9, "slope": 11, "ca": 12, "thal": 13, "target": 14}
_DBL_FIELDS = {"age": 1, "trestbps": 4, "chol": 5, "thalach": 8, "oldpeak": 10}
_ORDER = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak",
          "slope", "ca", "thal", "target")
EXAM_CSV_LOAD_SQL = (f"WITH {_LINES} SELECT file_name, line_no, " + ", ".join(
    f"CAST(x[{_INT_FIELDS[c]}] AS INTEGER) AS {c}" if c in _INT_FIELDS else f"x[{_DBL_FIELDS[c]}] AS {c}"
    for c in _ORDER) + " FROM kd WHERE kind = 'accepted'")

SCALER_PARAMETERS_SQL = f"WITH {SPLIT} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS slot, count(*) AS n, avg({c}) AS mean, stddev_samp({c}) AS std "
    f"FROM split_cohort WHERE split = 'train'" for i, c in enumerate(MEASURES))

_CATS = ("cp", "thal", "slope")
CATEGORY_INDEX_SQL = (
    f"WITH {SPLIT}, cnt AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c}_code AS code, count(*) AS n FROM split_cohort WHERE split = 'train' GROUP BY 2"
        for c in _CATS)
    + ") SELECT column_name, code, n, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, code) - 1 AS INTEGER) AS index "
    "FROM cnt UNION ALL SELECT column_name, NULL, 0, CAST(count(*) AS INTEGER) FROM cnt GROUP BY column_name")

UNSEEN_CATEGORY_RATE_SQL = (
    f"WITH {SPLIT}, {_REQ} " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS requests, count(*) FILTER (WHERE {canon(c)} IS NULL OR "
        f"{canon(c)} NOT IN (SELECT {c}_code FROM split_cohort WHERE split = 'train')) AS unseen, "
        f"count(*) FILTER (WHERE {canon(c)} IS NULL OR {canon(c)} NOT IN (SELECT {c}_code FROM split_cohort "
        f"WHERE split = 'train')) / count(*) AS unseen_share FROM requests" for c in _CATS))

FEATURE_SLOT_NAMES_SQL = (
    f"WITH {SPLIT}, cnt AS (" + " UNION ALL ".join(
        f"SELECT {k} AS o, '{c}' AS column_name, {c}_code AS code, count(*) AS n FROM split_cohort WHERE split = 'train' GROUP BY 3"
        for k, c in enumerate(_CATS))
    + "), slots AS (SELECT o, 0 AS part, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, code) AS r, "
    "column_name, column_name || '=' || code AS name FROM cnt UNION ALL "
    "SELECT o, 1, 0, column_name, column_name || '=unknown' FROM cnt GROUP BY o, column_name UNION ALL "
    + " UNION ALL ".join(f"SELECT {10 + i}, 0, 0, '{c}', '{c}'" for i, c in enumerate(MEASURES))
    + ") SELECT CAST(row_number() OVER (ORDER BY o, part, r) - 1 AS INTEGER) AS slot, column_name AS source_column, name FROM slots")

FEATURE_ASSEMBLY_SQL = f"WITH {COHORT} SELECT record_id, [age, trestbps, chol, thalach, oldpeak] AS numeric_features FROM cohort"

_AUDITED = [c for c in EXAM_COLUMNS if c not in ("record_id", "loaded_at")]
_PACK = "struct_pack(" + ", ".join(f"{c} := {c}" for c in _AUDITED) + ")"
DUPLICATE_RECORD_AUDIT_SQL = (
    f"WITH g AS (SELECT record_id, count(*) AS rows, count(DISTINCT loaded_at) AS versions, "
    f"min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, arg_min({_PACK}, loaded_at) AS f, "
    f"arg_max({_PACK}, loaded_at) AS l FROM heart_exams GROUP BY record_id HAVING count(*) > 1) "
    "SELECT record_id, rows, versions, first_loaded, last_loaded, list_filter(["
    + ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _AUDITED)
    + "], lambda x: x IS NOT NULL) AS changed_columns FROM g")

_CHECKED = list(CODES) + list(MEASURES) + ["target"]
EXAM_VALIDATION_QUARANTINE_SQL = (
    f"WITH {LATEST}, v AS (SELECT record_id, " + ", ".join(f"{canon(c)} AS {c}" for c in CODES)
    + ", " + ", ".join(MEASURES) + ", target FROM latest), "
    "m AS (SELECT record_id, list_filter(["
    + ", ".join(f"CASE WHEN {_missing(c) if c in MEASURES else c + ' IS NULL'} THEN '{c}' END" for c in _CHECKED)
    + "], lambda x: x IS NOT NULL) AS miss, list_filter(["
    + ", ".join(f"CASE WHEN {c} NOT IN {_domain(c)} THEN '{c}' END" for c in CODES)
    + "], lambda x: x IS NOT NULL) AS bad FROM v) "
    "SELECT record_id, CASE WHEN len(miss) > 0 OR len(bad) > 0 THEN 'quarantined' ELSE 'valid' END AS status, "
    "CASE WHEN len(miss) > 0 THEN 'missing' WHEN len(bad) > 0 THEN 'bad_code' END AS reason, "
    "CASE WHEN len(miss) > 0 THEN miss WHEN len(bad) > 0 THEN bad ELSE []::VARCHAR[] END AS bad_columns FROM m")

SITE_CODE_DRIFT_SQL = (
    "WITH f AS (SELECT site_id, CAST(date_trunc('month', timezone('UTC', exam_ts)) AS DATE) AS month, ("
    + " OR ".join(f"coalesce({c} IS NOT NULL AND {c} IS DISTINCT FROM {canon(c)}, false)" for c in CODES)
    + ") AS nc, (" + " OR ".join(f"coalesce({canon(c)} IS NULL OR {canon(c)} NOT IN {_domain(c)}, true)" for c in CODES)
    + ") AS ux FROM heart_exams) SELECT site_id, month, count(*) AS rows, count(*) FILTER (WHERE nc) AS non_canonical_rows, "
    "count(*) FILTER (WHERE ux) AS unexpected_rows, count(*) FILTER (WHERE nc) / count(*) AS non_canonical_share, "
    "count(*) FILTER (WHERE ux) / count(*) AS unexpected_share FROM f GROUP BY ALL")

MODEL_ACCURACY_BY_SITE_SQL = (
    f"WITH {LATEST} SELECT p.model_name, l.site_id, count(*) AS n, "
    "avg(CASE WHEN p.predicted = l.target THEN 1.0 ELSE 0.0 END) AS accuracy FROM prediction_log p "
    "JOIN latest l USING (record_id) WHERE p.predicted IS NOT NULL AND l.target IS NOT NULL GROUP BY ALL")

CLASS_CALIBRATION_SQL = (
    f"WITH {LATEST}, e AS (SELECT p.model_name, CAST(l.target AS DOUBLE) AS label, "
    "CAST(generate_subscripts(p.probability, 1) - 1 AS INTEGER) AS class, unnest(p.probability) AS prob "
    "FROM prediction_log p JOIN latest l USING (record_id) WHERE l.target IS NOT NULL "
    "AND p.probability IS NOT NULL AND len(p.probability) = 5 AND list_count(p.probability) = 5) "
    "SELECT model_name, class, CAST(least(greatest(floor(prob * 10), 0), 9) AS INTEGER) AS bin, count(*) AS n, "
    "avg(prob) AS mean_probability, avg(CASE WHEN label = class THEN 1.0 ELSE 0.0 END) AS observed_share "
    "FROM e GROUP BY ALL")
