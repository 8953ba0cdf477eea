"""Reference SQL (DuckDB dialect) stating what the incident jobs return.

Each constant is a complete query over the tables registered as views under
their own names. They restate the rules with joins and aggregates and serve
as independent checks of the Spark jobs; they are not used by the jobs.
"""

from __future__ import annotations

TS_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"


def _hash(key_sql: str, seed: str = "0") -> str:
    return f"('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"


def _parsed(table: str) -> str:
    return f"""(SELECT *, CASE WHEN regexp_full_match(trim_ws, '{TS_PATTERN}')
                              THEN try_cast(trim_ws AS TIMESTAMP) END AS ts
             FROM (SELECT *, regexp_replace(occurred_at, '^\\s+|\\s+$', '', 'g') AS trim_ws FROM {table}))"""


def _features(table: str, key: str, labelled: bool) -> str:
    label = "lc.code AS label," if labelled else ""
    label_join = ("LEFT JOIN vocab_entries lc ON lc.vocab = 'category' AND lc.value = i.category"
                  if labelled else "")
    label_ok = "AND lc.code IS NOT NULL" if labelled else ""
    return f"""SELECT i.{key}, {label}
       [CAST(wd.code AS DOUBLE), CAST(di.code AS DOUBLE), i.x, i.y,
        CAST(hour(i.ts) AS DOUBLE), CAST(month(i.ts) AS DOUBLE), CAST(year(i.ts) AS DOUBLE)] AS features,
       coalesce(wd.code IS NOT NULL AND di.code IS NOT NULL AND i.ts IS NOT NULL
                AND isfinite(i.x) AND isfinite(i.y) {label_ok}, false) AS valid
FROM {_parsed(table)} i
{label_join}
LEFT JOIN vocab_entries wd ON wd.vocab = 'weekday' AND wd.value = i.weekday
LEFT JOIN vocab_entries di ON di.vocab = 'district' AND di.value = i.district"""


LABELLED = f"""labelled AS (
SELECT f.*, {_hash('f.row_id')} AS h, ({_hash('f.row_id')} % 100) < 20 AS held_out
FROM ({_features('incidents', 'row_id', True)}) f)"""

HELD_OUT = "held AS (SELECT * FROM labelled WHERE valid AND held_out)"
TRAINING = "train AS (SELECT * FROM labelled WHERE valid AND NOT held_out)"
OPEN = f"open_rows AS ({_features('open_incidents', 'id', False)})"


def _model(version_sql: str) -> str:
    """CTEs nb_c (per class and feature), lin_c and km_c of one stored version."""
    return f"""m AS (SELECT DISTINCT version, model, slot, n, vec, m2, bias FROM model_store
       WHERE version = ({version_sql})),
nb_j AS (SELECT slot, n, j, vec[j] AS mu, m2[j] AS s FROM m, range(1, 8) t(j) WHERE model = 'nb'),
nb_tot AS (SELECT sum(n) AS big_n FROM m WHERE model = 'nb'),
nb_grand AS (SELECT j, sum(n * mu) / sum(n) AS gm FROM nb_j GROUP BY j),
nb_eps AS (SELECT greatest(1e-4 * max(v), 1e-12) AS eps FROM (
    SELECT g.j, (sum(x.s) + sum(x.n * (x.mu - g.gm) * (x.mu - g.gm))) / max(t.big_n) AS v
    FROM nb_j x JOIN nb_grand g USING (j), nb_tot t GROUP BY g.j)),
nb_c AS (SELECT x.slot, x.n, x.j, x.mu, x.s / x.n + e.eps AS var, ln(x.n / t.big_n) AS lp
         FROM nb_j x, nb_eps e, nb_tot t),
lin_c AS (SELECT model, slot, j, vec[j] AS w, bias FROM m, range(1, 8) t(j) WHERE model IN ('sgd', 'pac')),
km_c AS (SELECT slot, j, vec[j] AS c FROM m, range(1, 8) t(j) WHERE model = 'mbk')"""


NEWEST = "SELECT max(version) FROM model_store WHERE committed_at IS NOT NULL"


def _predictions(rows: str, key: str) -> str:
    """CTE `pred` with key, nb, sgd, pac, mbk, dist2 for the valid rows of `rows`."""
    return f"""xr AS (SELECT r.{key} AS k, j, r.features[j] AS x FROM {rows} r, range(1, 8) t(j) WHERE r.valid),
nb_s AS (SELECT xr.k, c.slot, max(c.lp) - 0.5 * sum(ln(2 * pi() * c.var) + (xr.x - c.mu) * (xr.x - c.mu) / c.var) AS s
         FROM xr JOIN nb_c c USING (j) GROUP BY xr.k, c.slot),
nb_p AS (SELECT k, slot AS nb FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY s DESC, slot) AS rn
         FROM nb_s) WHERE rn = 1),
lin_s AS (SELECT xr.k, c.model, c.slot, sum(xr.x * c.w) + max(c.bias) AS s
          FROM xr JOIN lin_c c USING (j) GROUP BY xr.k, c.model, c.slot),
lin_p AS (SELECT k, max(CASE WHEN model = 'sgd' THEN slot END) AS sgd, max(CASE WHEN model = 'pac' THEN slot END) AS pac
          FROM (SELECT *, row_number() OVER (PARTITION BY k, model ORDER BY s DESC, slot) AS rn FROM lin_s)
          WHERE rn = 1 GROUP BY k),
km_s AS (SELECT xr.k, c.slot, sum((xr.x - c.c) * (xr.x - c.c)) AS d FROM xr JOIN km_c c USING (j) GROUP BY xr.k, c.slot),
km_p AS (SELECT k, slot AS mbk, d AS dist2 FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY d, slot) AS rn
         FROM km_s) WHERE rn = 1),
pred AS (SELECT r.{key} AS k, nb_p.nb, lin_p.sgd, lin_p.pac, km_p.mbk, km_p.dist2
         FROM {rows} r LEFT JOIN nb_p ON nb_p.k = r.{key} AND r.valid LEFT JOIN lin_p ON lin_p.k = r.{key} AND r.valid
         LEFT JOIN km_p ON km_p.k = r.{key} AND r.valid)"""


def _name(code_sql: str) -> str:
    return (f"coalesce((SELECT value FROM vocab_entries WHERE vocab = 'category' AND code = {code_sql}), "
            f"CAST({code_sql} AS VARCHAR))")


CATEGORY_CODES = """SELECT i.row_id, v.code AS label FROM incidents i
LEFT JOIN vocab_entries v ON v.vocab = 'category' AND v.value = i.category"""

DISTRICT_CODES = """SELECT i.row_id, v.code AS district_code FROM incidents i
LEFT JOIN vocab_entries v ON v.vocab = 'district' AND v.value = i.district"""

WEEKDAY_CODES = """SELECT i.row_id, v.code AS weekday_code FROM incidents i
LEFT JOIN vocab_entries v ON v.vocab = 'weekday' AND v.value = i.weekday"""

CODES_OR_TEXT = """SELECT i.row_id,
  coalesce(CAST(c.code AS VARCHAR), i.category) AS category,
  coalesce(CAST(d.code AS VARCHAR), i.district) AS district,
  coalesce(CAST(w.code AS VARCHAR), i.weekday) AS weekday
FROM incidents i
LEFT JOIN vocab_entries c ON c.vocab = 'category' AND c.value = i.category
LEFT JOIN vocab_entries d ON d.vocab = 'district' AND d.value = i.district
LEFT JOIN vocab_entries w ON w.vocab = 'weekday' AND w.value = i.weekday"""

SLOT_NAMES = """SELECT m.version, m.model, m.slot, coalesce(v.value, CAST(m.slot AS VARCHAR)) AS name
FROM model_store m LEFT JOIN vocab_entries v ON v.vocab = 'category' AND v.code = m.slot"""

OCCURRENCE_TIMES = f"SELECT row_id, ts AS occurred FROM {_parsed('incidents')}"

OCCURRENCE_PARTS = f"SELECT row_id, hour(ts) AS hour, month(ts) AS month, year(ts) AS year FROM {_parsed('incidents')}"

ROW_SPLIT = f"SELECT row_id, {_hash('row_id')} AS h, ({_hash('row_id')} % 100) < 20 AS held_out FROM incidents"

INCIDENT_FEATURES = f"WITH {LABELLED} SELECT row_id, label, features, valid FROM labelled"

OPEN_FEATURES = f"WITH {OPEN} SELECT id, features, valid FROM open_rows"

FIRST_ROWS = f"WITH {LABELLED} SELECT row_id, label, features FROM labelled ORDER BY row_id LIMIT 20"

CATEGORY_COUNTS = f"""WITH {LABELLED},
c AS (SELECT label, count(*) AS n, count(*) FILTER (WHERE valid) AS nv FROM labelled WHERE label IS NOT NULL GROUP BY label),
tot AS (SELECT sum(n) AS t FROM c)
SELECT v.code AS label, v.value AS name, coalesce(c.n, 0)::BIGINT AS rows, coalesce(c.nv, 0)::BIGINT AS valid_rows,
       CASE WHEN tot.t > 0 THEN coalesce(c.n, 0) / tot.t END AS share
FROM vocab_entries v LEFT JOIN c ON c.label = v.code, tot WHERE v.vocab = 'category'"""

UNKNOWN_VALUES = f"""WITH p AS {_parsed('incidents')},
bad AS (
  SELECT 'category' AS field, category AS value FROM p
    WHERE category IS NULL OR category NOT IN (SELECT value FROM vocab_entries WHERE vocab = 'category')
  UNION ALL SELECT 'weekday', weekday FROM p
    WHERE weekday IS NULL OR weekday NOT IN (SELECT value FROM vocab_entries WHERE vocab = 'weekday')
  UNION ALL SELECT 'district', district FROM p
    WHERE district IS NULL OR district NOT IN (SELECT value FROM vocab_entries WHERE vocab = 'district')
  UNION ALL SELECT 'occurred_at', occurred_at FROM p WHERE ts IS NULL)
SELECT field, value, count(*)::BIGINT AS rows FROM bad GROUP BY field, value"""

NEWEST_VERSION_ROWS = f"""SELECT DISTINCT version, model, slot, n, vec, m2, bias FROM model_store
WHERE version = ({NEWEST})"""

VERSION_AUDIT = """SELECT version, max(committed_at) IS NOT NULL AS committed, max(committed_at) AS committed_at,
  count(*) FILTER (WHERE model = 'nb')::BIGINT AS nb_slots, count(*) FILTER (WHERE model = 'sgd')::BIGINT AS sgd_slots,
  count(*) FILTER (WHERE model = 'pac')::BIGINT AS pac_slots, count(*) FILTER (WHERE model = 'mbk')::BIGINT AS mbk_slots,
  coalesce(sum(n) FILTER (WHERE model = 'nb'), 0)::BIGINT AS nb_rows,
  (count(*) FILTER (WHERE model = 'nb') > 0 AND count(*) FILTER (WHERE model = 'sgd') > 0
   AND count(*) FILTER (WHERE model = 'pac') > 0 AND count(*) FILTER (WHERE model = 'mbk') > 0) AS complete
FROM (SELECT DISTINCT * FROM model_store) GROUP BY version"""

EARLIEST_DELIVERY = """SELECT line_id, min(received_at) AS received_at, arg_min(value, received_at) AS value,
  count(*)::BIGINT AS deliveries FROM train_feed GROUP BY line_id"""

NB_TRAINING_STATE = f"""WITH {LABELLED}, {TRAINING},
tj AS (SELECT label, j, features[j] AS x FROM train, range(1, 8) t(j)),
c AS (SELECT label AS slot, j, count(*) AS n, avg(x) AS mu, var_pop(x) * count(*) AS s FROM tj GROUP BY label, j),
tot AS (SELECT count(*) AS big_n FROM train),
eps AS (SELECT greatest(1e-4 * max(v), 1e-12) AS eps FROM (SELECT j, var_pop(x) AS v FROM tj GROUP BY j))
SELECT slot, max(n)::BIGINT AS n, list(mu ORDER BY j) AS vec, list(s ORDER BY j) AS m2,
       max(n) / max(tot.big_n) AS prior, max(eps.eps) AS eps
FROM c, tot, eps GROUP BY slot"""

NB_OPEN_PREDICTIONS = f"""WITH {OPEN}, {_model(NEWEST)}, {_predictions('open_rows', 'id')}
SELECT k AS id, nb AS pred FROM pred"""

LINEAR_OPEN_PREDICTIONS = f"""WITH {OPEN}, {_model(NEWEST)}, {_predictions('open_rows', 'id')}
SELECT k AS id, sgd, pac FROM pred"""

OPEN_CLUSTERS = f"""WITH {OPEN}, {_model(NEWEST)}, {_predictions('open_rows', 'id')}
SELECT k AS id, mbk AS cluster, dist2 FROM pred"""

OPEN_CODES = f"""WITH {OPEN}, {_model(NEWEST)}, {_predictions('open_rows', 'id')}
SELECT k AS id, nb, sgd, pac, mbk FROM pred"""


def _open_names(version_sql: str) -> str:
    return f"""WITH {OPEN}, {_model(version_sql)}, {_predictions('open_rows', 'id')}
SELECT k AS id, {_name('nb')} AS nb, {_name('sgd')} AS sgd, {_name('pac')} AS pac, {_name('mbk')} AS mbk FROM pred"""


OPEN_NAMES = _open_names(NEWEST)
OPEN_NAMES_VERSION_3 = _open_names("SELECT 3")

_HELD_PRED = f"{LABELLED}, {HELD_OUT}, {_model(NEWEST)}, {_predictions('held', 'row_id')}"
_LONG = """long AS (SELECT h.label, 'nb' AS model, p.nb AS pred FROM held h JOIN pred p ON p.k = h.row_id
  UNION ALL SELECT h.label, 'sgd', p.sgd FROM held h JOIN pred p ON p.k = h.row_id
  UNION ALL SELECT h.label, 'pac', p.pac FROM held h JOIN pred p ON p.k = h.row_id
  UNION ALL SELECT h.label, 'mbk', p.mbk FROM held h JOIN pred p ON p.k = h.row_id)"""

HOLDOUT_ACCURACY = f"""WITH {_HELD_PRED}, {_LONG}
SELECT model, count(*)::BIGINT AS rows, count(*) FILTER (WHERE label = pred)::BIGINT AS correct,
       count(*) FILTER (WHERE label = pred) / count(*) AS accuracy FROM long GROUP BY model"""

HOLDOUT_CONFUSION = f"""WITH {_HELD_PRED}, {_LONG}
SELECT model, label, pred, count(*)::BIGINT AS rows FROM long GROUP BY model, label, pred"""


def _report(conf_sql: str, models_sql: str) -> str:
    return f"""{conf_sql},
dom AS (SELECT m.model, c.code AS c FROM ({models_sql}) m, vocab_entries c WHERE c.vocab = 'category'),
totals AS (SELECT model, sum(rows) AS total FROM conf GROUP BY model),
per AS (SELECT d.model, d.c,
   coalesce((SELECT sum(rows) FROM conf x WHERE x.model = d.model AND x.label = d.c AND x.pred = d.c), 0) AS tp,
   coalesce((SELECT sum(rows) FROM conf x WHERE x.model = d.model AND x.label = d.c), 0) AS support,
   coalesce((SELECT sum(rows) FROM conf x WHERE x.model = d.model AND x.pred = d.c), 0) AS predicted
   FROM dom d),
met AS (SELECT model, c, tp, support,
   CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
   CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
   CASE WHEN predicted + support > 0 THEN 2 * tp / (predicted + support) ELSE 0 END AS f1 FROM per)
SELECT model, CAST(c AS VARCHAR) AS label, precision, recall, f1, support::BIGINT AS support FROM met
UNION ALL SELECT m.model, 'micro', sum(tp) / max(t.total), sum(tp) / max(t.total), sum(tp) / max(t.total), max(t.total)::BIGINT
  FROM met m JOIN totals t USING (model) GROUP BY m.model
UNION ALL SELECT m.model, 'macro', avg(precision), avg(recall), avg(f1), max(t.total)::BIGINT
  FROM met m JOIN totals t USING (model) GROUP BY m.model
UNION ALL SELECT m.model, 'weighted', sum(precision * support) / max(t.total), sum(recall * support) / max(t.total),
  sum(f1 * support) / max(t.total), max(t.total)::BIGINT FROM met m JOIN totals t USING (model) GROUP BY m.model"""


HOLDOUT_CLASS_REPORT = _report(
    f"""WITH {_HELD_PRED}, {_LONG},
conf AS (SELECT model, label, pred, count(*) AS rows FROM long GROUP BY model, label, pred)""",
    "SELECT DISTINCT model FROM conf")

HOLDOUT_ACCURACY_BY_DISTRICT = f"""WITH {_HELD_PRED},
long AS (SELECT h.label, CAST(h.features[2] AS INTEGER) AS dc, m.model,
           CASE m.model WHEN 'nb' THEN p.nb WHEN 'sgd' THEN p.sgd WHEN 'pac' THEN p.pac ELSE p.mbk END AS pred
         FROM held h JOIN pred p ON p.k = h.row_id,
              (SELECT unnest(['nb', 'sgd', 'pac', 'mbk']) AS model) m)
SELECT l.model, v.value AS district, count(*)::BIGINT AS rows, count(*) FILTER (WHERE l.label = l.pred)::BIGINT AS correct,
       count(*) FILTER (WHERE l.label = l.pred) / count(*) AS accuracy
FROM long l JOIN vocab_entries v ON v.vocab = 'district' AND v.code = l.dc GROUP BY l.model, v.value"""

NB_MISSES = f"""WITH {_HELD_PRED}
SELECT h.row_id, {_name('h.label')} AS label_name, {_name('p.nb')} AS pred_name, i.district, i.address
FROM held h JOIN pred p ON p.k = h.row_id JOIN incidents i ON i.row_id = h.row_id WHERE p.nb <> h.label"""

TOP_CONFUSIONS = f"""WITH {_HELD_PRED}, {_LONG},
conf AS (SELECT model, label, pred, count(*) AS rows FROM long WHERE model IN ('nb', 'sgd', 'pac') AND label <> pred
         GROUP BY model, label, pred),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY rows DESC, label, pred) AS rank FROM conf)
SELECT model, CAST(rank AS INTEGER) AS rank, {_name('label')} AS label_name, {_name('pred')} AS pred_name,
       rows::BIGINT AS rows FROM ranked WHERE rank <= 10"""

PREDICTION_DISTRIBUTION = f"""WITH {OPEN}, {_model(NEWEST)}, {_predictions('open_rows', 'id')},
named AS (SELECT {_name('nb')} AS nb, {_name('sgd')} AS sgd, {_name('pac')} AS pac, {_name('mbk')} AS mbk FROM pred),
long AS (SELECT 'nb' AS model, nb AS name FROM named UNION ALL SELECT 'sgd', sgd FROM named
         UNION ALL SELECT 'pac', pac FROM named UNION ALL SELECT 'mbk', mbk FROM named)
SELECT model, name, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM open_incidents) AS share
FROM long GROUP BY model, name"""

PREDICTION_AGREEMENT = f"""WITH {OPEN}, {_model(NEWEST)}, {_predictions('open_rows', 'id')},
v AS (SELECT p.* FROM pred p JOIN open_rows o ON o.id = p.k WHERE o.valid)
SELECT 'nb' AS model_a, 'sgd' AS model_b, count(*)::BIGINT AS rows, count(*) FILTER (WHERE nb = sgd)::BIGINT AS agree,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE nb = sgd) / count(*) END AS share FROM v
UNION ALL SELECT 'nb', 'pac', count(*), count(*) FILTER (WHERE nb = pac),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE nb = pac) / count(*) END FROM v
UNION ALL SELECT 'sgd', 'pac', count(*), count(*) FILTER (WHERE sgd = pac),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE sgd = pac) / count(*) END FROM v"""

MAJORITY_BASELINE = f"""WITH {LABELLED},
c AS (SELECT label, count(*) FILTER (WHERE NOT held_out) AS tr, count(*) FILTER (WHERE held_out) AS ho
      FROM labelled WHERE valid GROUP BY label),
best AS (SELECT * FROM c WHERE tr > 0 ORDER BY tr DESC, label LIMIT 1)
SELECT best.label, {_name('best.label')} AS name, best.tr::BIGINT AS train_rows,
       (SELECT sum(ho) FROM c)::BIGINT AS holdout_rows, best.ho::BIGINT AS correct,
       best.ho / (SELECT sum(ho) FROM c) AS accuracy FROM best"""

_ALL_VALID_PRED = f"{LABELLED}, valid_rows AS (SELECT * FROM labelled WHERE valid), {_model(NEWEST)}, " \
                  f"{_predictions('valid_rows', 'row_id')}"

CLUSTER_MAJORITY = f"""WITH {_ALL_VALID_PRED},
a AS (SELECT v.label, p.mbk AS cluster FROM valid_rows v JOIN pred p ON p.k = v.row_id),
c AS (SELECT cluster, label, count(*) AS n FROM a GROUP BY cluster, label),
r AS (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label) AS rn,
             sum(n) OVER (PARTITION BY cluster) AS total FROM c)
SELECT cluster, label, {_name('label')} AS name, total::BIGINT AS rows, n / total AS share FROM r WHERE rn = 1"""

CLUSTER_PROFILE = f"""WITH {_ALL_VALID_PRED},
a AS (SELECT v.label, v.features, p.mbk AS cluster FROM valid_rows v JOIN pred p ON p.k = v.row_id),
aj AS (SELECT cluster, j, avg(features[j]) AS mu FROM a, range(1, 8) t(j) GROUP BY cluster, j),
prof AS (SELECT cluster, list(mu ORDER BY j) AS mean_features FROM aj GROUP BY cluster),
sizes AS (SELECT cluster, count(*) AS rows, count(DISTINCT label) AS dc FROM a GROUP BY cluster)
SELECT m.slot AS cluster, coalesce(s.rows, 0)::BIGINT AS rows, p.mean_features, m.vec AS centre,
       coalesce(s.dc, 0)::BIGINT AS distinct_categories
FROM m LEFT JOIN sizes s ON s.cluster = m.slot LEFT JOIN prof p ON p.cluster = m.slot WHERE m.model = 'mbk'"""

NB_HOLDOUT_REPORT = _report(
    f"""WITH {LABELLED}, {HELD_OUT}, {TRAINING},
tj AS (SELECT label, j, features[j] AS x FROM train, range(1, 8) t(j)),
st AS (SELECT label AS slot, j, count(*) AS n, avg(x) AS mu, var_pop(x) AS v FROM tj GROUP BY label, j),
tot AS (SELECT count(*) AS big_n FROM train),
eps AS (SELECT greatest(1e-4 * max(v), 1e-12) AS eps FROM (SELECT j, var_pop(x) AS v FROM tj GROUP BY j)),
nb_c AS (SELECT slot, j, mu, v + eps.eps AS var, ln(n / tot.big_n) AS lp FROM st, eps, tot),
xr AS (SELECT row_id AS k, j, features[j] AS x FROM held, range(1, 8) t(j)),
s AS (SELECT xr.k, c.slot, max(c.lp) - 0.5 * sum(ln(2 * pi() * c.var) + (xr.x - c.mu) * (xr.x - c.mu) / c.var) AS s
      FROM xr JOIN nb_c c USING (j) GROUP BY xr.k, c.slot),
p AS (SELECT k, slot FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY s DESC, slot) AS rn FROM s) WHERE rn = 1),
conf AS (SELECT 'nb' AS model, h.label, p.slot AS pred, count(*) AS rows FROM held h JOIN p ON p.k = h.row_id
         GROUP BY h.label, p.slot)""",
    "SELECT 'nb' AS model")

_V5 = "SELECT 5"

CENTRES_AFTER_BATCH = f"""WITH {LABELLED}, {TRAINING}, {_model(_V5)},
xr AS (SELECT t.row_id AS k, j, t.features[j] AS x FROM train t, range(1, 8) t2(j)),
d AS (SELECT xr.k, c.slot, sum((xr.x - c.c) * (xr.x - c.c)) AS d FROM xr JOIN km_c c USING (j) GROUP BY xr.k, c.slot),
a AS (SELECT k, slot FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY d, slot) AS rn FROM d) WHERE rn = 1),
s AS (SELECT a.slot, xr.j, count(*) AS cnt, sum(xr.x) AS sx FROM a JOIN xr USING (k) GROUP BY a.slot, xr.j),
old AS (SELECT slot, n, j, vec[j] AS c FROM m, range(1, 8) t(j) WHERE model = 'mbk')
SELECT o.slot, (max(o.n) + coalesce(max(s.cnt), 0))::BIGINT AS n,
       list(CASE WHEN s.cnt IS NULL THEN o.c ELSE (o.n * o.c + s.sx) / (o.n + s.cnt) END ORDER BY o.j) AS vec
FROM old o LEFT JOIN s ON s.slot = o.slot AND s.j = o.j GROUP BY o.slot"""

NB_MERGED_STATE = f"""WITH {LABELLED}, {TRAINING}, {_model(_V5)},
tj AS (SELECT label, j, features[j] AS x FROM train, range(1, 8) t(j)),
b AS (SELECT label AS slot, j, count(*) AS n, avg(x) AS mu, var_pop(x) * count(*) AS s FROM tj GROUP BY label, j),
a AS (SELECT slot, n, j, vec[j] AS mu, m2[j] AS s FROM m, range(1, 8) t(j) WHERE model = 'nb'),
mg AS (SELECT coalesce(a.slot, b.slot) AS slot, coalesce(a.j, b.j) AS j,
         CASE WHEN a.n IS NULL THEN b.n WHEN b.n IS NULL THEN a.n ELSE a.n + b.n END AS n,
         CASE WHEN a.n IS NULL THEN b.mu WHEN b.n IS NULL THEN a.mu
              ELSE a.mu + (b.mu - a.mu) * b.n / (a.n + b.n) END AS mu,
         CASE WHEN a.n IS NULL THEN b.s WHEN b.n IS NULL THEN a.s
              ELSE a.s + b.s + (b.mu - a.mu) * (b.mu - a.mu) * a.n * b.n / (a.n + b.n) END AS s
       FROM a FULL OUTER JOIN b ON a.slot = b.slot AND a.j = b.j)
SELECT slot, max(n)::BIGINT AS n, list(mu ORDER BY j) AS vec,
       CASE WHEN bool_or(s IS NULL) THEN NULL ELSE list(s ORDER BY j) END AS m2 FROM mg GROUP BY slot"""

_FEED_LINES = """lines AS (SELECT line_id, min(received_at) AS received_at, arg_min(value, received_at) AS value,
  count(*) AS deliveries FROM {feed} GROUP BY line_id),
st AS (SELECT *, CASE WHEN value IS NULL THEN 'null'
                      WHEN trim(value, ' \t\n\r') = '' THEN 'blank'
                      WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'malformed'
                      WHEN len(json_keys(value)) = 0 THEN 'empty' ELSE 'ok' END AS status FROM lines)"""

ENVELOPE_RECORD_KEYS = f"""WITH {_FEED_LINES.format(feed='train_feed')},
k AS (SELECT line_id, json_keys(value) AS keys FROM st WHERE status = 'ok')
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, keys[i] AS record_key FROM k, range(1, len(keys) + 1) t(i)"""

FEED_LINE_STATUS = f"""WITH {_FEED_LINES.format(feed='train_feed')}
SELECT 'train' AS feed, line_id, deliveries::BIGINT AS deliveries, received_at AS first_received_at, status,
       CASE WHEN status = 'ok' THEN len(json_keys(value)) ELSE 0 END::BIGINT AS records FROM st
UNION ALL
SELECT * FROM (WITH {_FEED_LINES.format(feed='score_feed')}
SELECT 'score', line_id, deliveries::BIGINT, received_at, status,
       CASE WHEN status = 'ok' THEN len(json_keys(value)) ELSE 0 END::BIGINT FROM st)"""

MAPPED_CLUSTER_NAMES = f"""WITH {_ALL_VALID_PRED},
a AS (SELECT v.label, p.mbk AS cluster FROM valid_rows v JOIN pred p ON p.k = v.row_id),
c AS (SELECT cluster, label, count(*) AS n FROM a GROUP BY cluster, label),
best AS (SELECT cluster, label FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, label) AS rn
         FROM c) WHERE rn = 1),
{OPEN}, op_x AS (SELECT o.id AS k, j, o.features[j] AS x FROM open_rows o, range(1, 8) t(j) WHERE o.valid),
op_d AS (SELECT op_x.k, c.slot, sum((op_x.x - c.c) * (op_x.x - c.c)) AS d FROM op_x JOIN km_c c USING (j)
         GROUP BY op_x.k, c.slot),
op_p AS (SELECT k, slot FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY d, slot) AS rn FROM op_d)
         WHERE rn = 1)
SELECT o.id, op_p.slot AS cluster,
       CASE WHEN op_p.slot IS NOT NULL THEN coalesce({_name('b.label')}, {_name('op_p.slot')}) END AS mbk_name
FROM open_rows o LEFT JOIN op_p ON op_p.k = o.id LEFT JOIN best b ON b.cluster = op_p.slot"""

WIDE_NB_HOLDOUT = """WITH d AS (SELECT max(len(embedding)) AS dims FROM embeddings),
ok AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS features,
              ('0x' || substr(md5('0:' || CAST(vec_id AS VARCHAR)), 1, 8))::BIGINT AS h
       FROM embeddings, d
       WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = d.dims
         AND list_bool_and(list_transform(embedding, lambda v: v IS NOT NULL AND isfinite(v)))),
train AS (SELECT * FROM ok WHERE h % 100 >= 20),
held AS (SELECT * FROM ok WHERE h % 100 < 20),
tj AS (SELECT label, j, features[j] AS x FROM train, d, range(1, d.dims + 1) t(j)),
st AS (SELECT label AS slot, j, count(*) AS n, avg(x) AS mu, var_pop(x) AS v FROM tj GROUP BY label, j),
tot AS (SELECT count(*) AS big_n FROM train),
eps AS (SELECT greatest(1e-4 * max(v), 1e-12) AS eps FROM (SELECT j, var_pop(x) AS v FROM tj GROUP BY j)),
c AS (SELECT slot, j, mu, v + eps.eps AS var, ln(n / tot.big_n) AS lp FROM st, eps, tot),
xr AS (SELECT vec_id AS k, j, features[j] AS x FROM held, d, range(1, d.dims + 1) t(j)),
s AS (SELECT xr.k, c.slot, max(c.lp) - 0.5 * sum(ln(2 * pi() * c.var) + (xr.x - c.mu) * (xr.x - c.mu) / c.var) AS s
      FROM xr JOIN c USING (j) GROUP BY xr.k, c.slot),
p AS (SELECT k, slot FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY s DESC, slot) AS rn FROM s)
      WHERE rn = 1)
SELECT h.vec_id, h.label, p.slot AS pred FROM held h JOIN p ON p.k = h.vec_id"""


def _num(field: str) -> str:
    """A double field: JSON numbers (NaN included) only; quoted numbers and text give null."""
    return (f"CASE WHEN json_type(r->'{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT') "
            f"THEN CAST(r->>'{field}' AS DOUBLE) END")


def _records(feed: str) -> str:
    """CTEs lines, st and rec: one row per record of the feed's ok lines, in document order."""
    return f"""{_FEED_LINES.format(feed=feed)},
rec AS (SELECT s.line_id, s.received_at, s.value AS line_value, j.value AS r,
               CAST(row_number() OVER (PARTITION BY s.line_id ORDER BY j.id) - 1 AS INTEGER) AS pos
        FROM st s, json_each(s.value) j WHERE s.status = 'ok')"""


_LABELLED_RECORDS = f"""{_records('train_feed')},
lrec AS (SELECT line_id, pos, received_at, line_value, r->>'feature0' AS occurred_at, r->>'feature1' AS category,
  r->>'feature2' AS description, r->>'feature3' AS weekday, r->>'feature4' AS district,
  r->>'feature5' AS resolution, r->>'feature6' AS address, {_num('feature7')} AS x, {_num('feature8')} AS y FROM rec)"""

_UNLABELLED_RECORDS = f"""{_records('score_feed')},
urec AS (SELECT line_id, pos, received_at, r->>'feature0' AS id, r->>'feature1' AS occurred_at,
  r->>'feature2' AS weekday, r->>'feature3' AS district, r->>'feature4' AS address,
  {_num('feature5')} AS x, {_num('feature6')} AS y FROM rec)"""

FEED_LABELLED_RECORDS = f"""WITH {_LABELLED_RECORDS}
SELECT line_id, pos, occurred_at, category, description, weekday, district, resolution, address, x, y FROM lrec"""

FEED_UNLABELLED_RECORDS = f"""WITH {_UNLABELLED_RECORDS}
SELECT line_id, pos, id, occurred_at, weekday, district, address, x, y FROM urec"""

FEED_RECORDS_BY_BATCH = f"""WITH {_LABELLED_RECORDS}
SELECT CAST(epoch_us(received_at) // 3000000 AS BIGINT) AS batch_id, line_id, received_at, pos, occurred_at,
       category, description, weekday, district, resolution, address, x, y FROM lrec"""

_FEED_FEATURES = f"""ff AS (
SELECT f.*, md5(l.line_value) || ':' || CAST(f.pos AS VARCHAR) AS key, l.received_at
FROM ({_features('lrec', 'line_id, i.pos', True)}) f JOIN lrec l ON l.line_id = f.line_id AND l.pos = f.pos),
ffs AS (SELECT *, {_hash('key')} AS h, ({_hash('key')} % 100) < 20 AS held_out FROM ff)"""

FEED_LABEL_AND_ID = f"""WITH {_LABELLED_RECORDS}, {_FEED_FEATURES}
SELECT line_id, pos, label, features, valid, key FROM ffs"""

FEED_QUARANTINE = f"""WITH {_LABELLED_RECORDS}, p AS {_parsed('lrec')}
SELECT line_id, pos, CASE
  WHEN category IS NULL OR category NOT IN (SELECT value FROM vocab_entries WHERE vocab = 'category') THEN 'label'
  WHEN ts IS NULL THEN 'timestamp'
  WHEN weekday IS NULL OR weekday NOT IN (SELECT value FROM vocab_entries WHERE vocab = 'weekday') THEN 'weekday'
  WHEN district IS NULL OR district NOT IN (SELECT value FROM vocab_entries WHERE vocab = 'district') THEN 'district'
  WHEN NOT coalesce(isfinite(x), false) THEN 'x'
  WHEN NOT coalesce(isfinite(y), false) THEN 'y' END AS reason
FROM p WHERE reason IS NOT NULL"""

FEED_NB_STATE = f"""WITH {_LABELLED_RECORDS}, {_FEED_FEATURES},
train AS (SELECT * FROM ffs WHERE valid AND NOT held_out),
tj AS (SELECT label, j, features[j] AS x FROM train, range(1, 8) t(j)),
c AS (SELECT label AS slot, j, count(*) AS n, avg(x) AS mu, var_pop(x) * count(*) AS s FROM tj GROUP BY label, j),
eps AS (SELECT greatest(1e-4 * max(v), 1e-12) AS eps FROM (SELECT j, var_pop(x) AS v FROM tj GROUP BY j))
SELECT slot, max(n)::BIGINT AS n, list(mu ORDER BY j) AS vec, list(s ORDER BY j) AS m2, max(eps.eps) AS eps
FROM c, eps GROUP BY slot"""

_STREAM_PRED = f"""{_UNLABELLED_RECORDS},
urows AS ({_features('urec', 'line_id, i.pos, i.id, i.received_at', False)}),
keyed AS (SELECT *, line_id * 1000000 + pos AS rk FROM urows),
{_model(NEWEST)}, {_predictions('keyed', 'rk')}"""

FEED_SCORES = f"""WITH {_STREAM_PRED}
SELECT k.line_id, k.pos, k.id, {_name('p.nb')} AS nb, {_name('p.sgd')} AS sgd, {_name('p.pac')} AS pac,
       {_name('p.mbk')} AS mbk FROM keyed k JOIN pred p ON p.k = k.rk"""

FEED_SCORES_BY_BATCH = f"""WITH {_STREAM_PRED}
SELECT CAST(epoch_us(k.received_at) // 3000000 AS BIGINT) AS batch_id, k.line_id, k.pos, k.id,
       {_name('p.nb')} AS nb, {_name('p.sgd')} AS sgd, {_name('p.pac')} AS pac, {_name('p.mbk')} AS mbk
FROM keyed k JOIN pred p ON p.k = k.rk"""

LATEST_SCORE_PER_ID = f"""WITH {_STREAM_PRED},
named AS (SELECT k.id, k.line_id, k.received_at, k.pos, {_name('p.nb')} AS nb, {_name('p.sgd')} AS sgd,
            {_name('p.pac')} AS pac, {_name('p.mbk')} AS mbk FROM keyed k JOIN pred p ON p.k = k.rk
          WHERE k.id IS NOT NULL)
SELECT id, line_id, received_at, pos, nb, sgd, pac, mbk FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, line_id DESC, pos DESC) AS rn FROM named)
WHERE rn = 1"""

DELIVERED_LINES = "SELECT line_id, received_at, value FROM train_feed"


def _models_by_version() -> str:
    """CTEs like _model, for every committed version at once (column version)."""
    return """mv AS (SELECT DISTINCT version, model, slot, n, vec, m2, bias FROM model_store
       WHERE version IN (SELECT version FROM model_store WHERE committed_at IS NOT NULL)),
vnb_j AS (SELECT version, slot, n, j, vec[j] AS mu, m2[j] AS s FROM mv, range(1, 8) t(j) WHERE model = 'nb'),
vnb_tot AS (SELECT version, sum(n) AS big_n FROM mv WHERE model = 'nb' GROUP BY version),
vnb_grand AS (SELECT version, j, sum(n * mu) / sum(n) AS gm FROM vnb_j GROUP BY version, j),
vnb_eps AS (SELECT version, greatest(1e-4 * max(v), 1e-12) AS eps FROM (
    SELECT x.version, x.j, (sum(x.s) + sum(x.n * (x.mu - g.gm) * (x.mu - g.gm))) / max(t.big_n) AS v
    FROM vnb_j x JOIN vnb_grand g USING (version, j) JOIN vnb_tot t USING (version) GROUP BY x.version, x.j)
    GROUP BY version),
vnb_c AS (SELECT x.version, x.slot, x.j, x.mu, x.s / x.n + e.eps AS var, ln(x.n / t.big_n) AS lp
          FROM vnb_j x JOIN vnb_eps e USING (version) JOIN vnb_tot t USING (version)),
vlin_c AS (SELECT version, model, slot, j, vec[j] AS w, bias FROM mv, range(1, 8) t(j) WHERE model IN ('sgd', 'pac')),
vkm_c AS (SELECT version, slot, j, vec[j] AS c FROM mv, range(1, 8) t(j) WHERE model = 'mbk'),
commits AS (SELECT version, min(committed_at) AS at FROM model_store WHERE committed_at IS NOT NULL GROUP BY version)"""


SCORES_AS_OF_ARRIVAL = f"""WITH {_UNLABELLED_RECORDS}, {_models_by_version()},
urows AS ({_features('urec', 'line_id, i.pos, i.id, i.received_at', False)}),
keyed AS (SELECT u.*, u.line_id * 1000000 + u.pos AS rk,
                 (SELECT max(c.version) FROM commits c WHERE c.at <= u.received_at) AS version FROM urows u),
xr AS (SELECT r.rk AS k, r.version, j, r.features[j] AS x FROM keyed r, range(1, 8) t(j) WHERE r.valid),
nb_s AS (SELECT xr.k, c.slot, max(c.lp) - 0.5 * sum(ln(2 * pi() * c.var) + (xr.x - c.mu) * (xr.x - c.mu) / c.var) AS s
         FROM xr JOIN vnb_c c USING (version, j) GROUP BY xr.k, c.slot),
nb_p AS (SELECT k, slot AS nb FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY s DESC, slot) AS rn
         FROM nb_s) WHERE rn = 1),
lin_s AS (SELECT xr.k, c.model, c.slot, sum(xr.x * c.w) + max(c.bias) AS s
          FROM xr JOIN vlin_c c USING (version, j) GROUP BY xr.k, c.model, c.slot),
lin_p AS (SELECT k, max(CASE WHEN model = 'sgd' THEN slot END) AS sgd, max(CASE WHEN model = 'pac' THEN slot END) AS pac
          FROM (SELECT *, row_number() OVER (PARTITION BY k, model ORDER BY s DESC, slot) AS rn FROM lin_s)
          WHERE rn = 1 GROUP BY k),
km_s AS (SELECT xr.k, c.slot, sum((xr.x - c.c) * (xr.x - c.c)) AS d FROM xr JOIN vkm_c c USING (version, j)
         GROUP BY xr.k, c.slot),
km_p AS (SELECT k, slot AS mbk FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY d, slot) AS rn
         FROM km_s) WHERE rn = 1)
SELECT r.line_id, r.pos, r.id, r.version, {_name('nb_p.nb')} AS nb, {_name('lin_p.sgd')} AS sgd,
       {_name('lin_p.pac')} AS pac, {_name('km_p.mbk')} AS mbk
FROM keyed r LEFT JOIN nb_p ON nb_p.k = r.rk LEFT JOIN lin_p ON lin_p.k = r.rk LEFT JOIN km_p ON km_p.k = r.rk"""


def _report_by(conf_sql: str) -> str:
    """Class report per (batch_id, model) of a `conf` CTE with batch_id, model, label, pred, rows."""
    return f"""{conf_sql},
dom AS (SELECT DISTINCT x.batch_id, x.model, c.code AS c FROM conf x, vocab_entries c WHERE c.vocab = 'category'),
totals AS (SELECT batch_id, model, sum(rows) AS total FROM conf GROUP BY batch_id, model),
per AS (SELECT d.batch_id, d.model, d.c,
   coalesce(sum(x.rows) FILTER (WHERE x.label = d.c AND x.pred = d.c), 0) AS tp,
   coalesce(sum(x.rows) FILTER (WHERE x.label = d.c), 0) AS support,
   coalesce(sum(x.rows) FILTER (WHERE x.pred = d.c), 0) AS predicted
   FROM dom d LEFT JOIN conf x ON x.batch_id = d.batch_id AND x.model = d.model GROUP BY d.batch_id, d.model, d.c),
met AS (SELECT batch_id, model, c, tp, support,
   CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
   CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall,
   CASE WHEN predicted + support > 0 THEN 2 * tp / (predicted + support) ELSE 0 END AS f1 FROM per)
SELECT batch_id, CAST(c AS VARCHAR) AS label, precision, recall, f1, support::BIGINT AS support FROM met
UNION ALL SELECT m.batch_id, 'micro', sum(tp) / max(t.total), sum(tp) / max(t.total), sum(tp) / max(t.total),
  max(t.total)::BIGINT FROM met m JOIN totals t USING (batch_id, model) GROUP BY m.batch_id
UNION ALL SELECT m.batch_id, 'macro', avg(precision), avg(recall), avg(f1), max(t.total)::BIGINT
  FROM met m JOIN totals t USING (batch_id, model) GROUP BY m.batch_id
UNION ALL SELECT m.batch_id, 'weighted', sum(precision * support) / max(t.total), sum(recall * support) / max(t.total),
  sum(f1 * support) / max(t.total), max(t.total)::BIGINT FROM met m JOIN totals t USING (batch_id, model)
  GROUP BY m.batch_id"""


FEED_BATCH_REPORT = _report_by(f"""WITH {_LABELLED_RECORDS}, {_FEED_FEATURES},
fb AS (SELECT *, CAST(epoch_us(received_at) // 3000000 AS BIGINT) AS batch FROM ffs),
train AS (SELECT * FROM fb WHERE valid AND NOT held_out),
held AS (SELECT * FROM fb WHERE valid AND held_out),
bl AS (SELECT DISTINCT batch AS b FROM held),
tj AS (SELECT bl.b, t.label, j, t.features[j] AS x FROM bl JOIN train t ON t.batch <= bl.b, range(1, 8) r(j)),
bst AS (SELECT b, label AS slot, j, count(*) AS n, avg(x) AS mu, var_pop(x) AS v FROM tj GROUP BY b, label, j),
tot AS (SELECT b, count(*) / 7 AS big_n FROM tj GROUP BY b),
eps AS (SELECT b, greatest(1e-4 * max(v), 1e-12) AS eps FROM (SELECT b, j, var_pop(x) AS v FROM tj GROUP BY b, j)
        GROUP BY b),
c AS (SELECT bst.b, slot, j, mu, v + eps.eps AS var, ln(n / tot.big_n) AS lp FROM bst JOIN eps USING (b) JOIN tot USING (b)),
xr AS (SELECT batch AS b, key AS k, j, features[j] AS x FROM held, range(1, 8) r(j)),
s AS (SELECT xr.b, xr.k, c.slot, max(c.lp) - 0.5 * sum(ln(2 * pi() * c.var) + (xr.x - c.mu) * (xr.x - c.mu) / c.var) AS s
      FROM xr JOIN c USING (b, j) GROUP BY xr.b, xr.k, c.slot),
p AS (SELECT b, k, slot FROM (SELECT *, row_number() OVER (PARTITION BY b, k ORDER BY s DESC, slot) AS rn FROM s)
      WHERE rn = 1),
conf AS (SELECT h.batch AS batch_id, 'nb' AS model, h.label, p.slot AS pred, count(*) AS rows
         FROM held h JOIN p ON p.b = h.batch AND p.k = h.key GROUP BY h.batch, h.label, p.slot)""")

SEEDED_CENTRES = f"""WITH RECURSIVE {LABELLED}, {TRAINING},
pts AS (SELECT row_id, features FROM train),
seeds(r, keys, centres) AS (
  SELECT 1, [f.row_id], [f.features] FROM (SELECT row_id, features FROM train ORDER BY h, row_id LIMIT 1) f
  UNION ALL
  SELECT s.r + 1, list_append(s.keys, nxt.row_id), list_append(s.centres, nxt.features)
  FROM seeds s, LATERAL (
    SELECT row_id, features FROM (
      SELECT p.row_id, p.features,
             list_min(list_transform(s.centres, lambda c: list_sum(list_transform(range(1, 8),
                 lambda j: (p.features[j] - c[j]) * (p.features[j] - c[j]))))) AS d2,
             {_hash('p.row_id', "0:' || CAST(s.r + 1 AS VARCHAR) || '")} AS hr
      FROM pts p) q
    WHERE d2 > 0 ORDER BY -ln((hr + 0.5) / 4294967296.0) / d2, row_id LIMIT 1) nxt
  WHERE s.r < 39)
SELECT CAST(i - 1 AS INTEGER) AS slot, keys[i] AS row_id, centres[i] AS vec
FROM (SELECT * FROM seeds ORDER BY r DESC LIMIT 1), range(1, len(keys) + 1) t(i)"""


# One online pass of SGD and PA-I over all training rows in (h, row_id) order, one row per
# recursion step (slow: use it on small tables).
def _sequential_linear(classes: int = 39, dims: int = 7) -> str:
    zeros_w = "[" + ",".join(["[" + ",".join(["0.0"] * dims) + "]"] * classes) + "]"
    zeros_b = "[" + ",".join(["0.0"] * classes) + "]"
    K, D = classes, dims
    return f"""WITH RECURSIVE {LABELLED}, {TRAINING},
    ordered AS (SELECT CAST(row_number() OVER (ORDER BY h, row_id) AS BIGINT) AS i, label, features FROM train),
    steps(i, sw, sb, pw, pb) AS (
      SELECT CAST(0 AS BIGINT), {zeros_w}::DOUBLE[][], {zeros_b}::DOUBLE[], {zeros_w}::DOUBLE[][], {zeros_b}::DOUBLE[]
      UNION ALL
      SELECT s.i + 1,
        list_transform(range(0, {K}), lambda c: list_transform(range(1, {D + 1}), lambda j:
            s.sw[c + 1][j] * (1 - (1.0 / (1e-4 * (1000 + s.i))) * 1e-4)
            + CASE WHEN (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END)
                        * (list_sum(list_transform(range(1, {D + 1}), lambda q: s.sw[c + 1][q] * o.features[q])) + s.sb[c + 1]) <= 1
                   THEN (1.0 / (1e-4 * (1000 + s.i))) * (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END) * o.features[j]
                   ELSE 0 END)),
        list_transform(range(0, {K}), lambda c: s.sb[c + 1]
            + CASE WHEN (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END)
                        * (list_sum(list_transform(range(1, {D + 1}), lambda q: s.sw[c + 1][q] * o.features[q])) + s.sb[c + 1]) <= 1
                   THEN (1.0 / (1e-4 * (1000 + s.i))) * (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END) ELSE 0 END),
        list_transform(range(0, {K}), lambda c: list_transform(range(1, {D + 1}), lambda j:
            s.pw[c + 1][j] + CASE WHEN list_sum(list_transform(o.features, lambda v: v * v)) > 0 THEN
              least(1.0, greatest(0.0, 1 - (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END)
                   * (list_sum(list_transform(range(1, {D + 1}), lambda q: s.pw[c + 1][q] * o.features[q])) + s.pb[c + 1]))
                   / list_sum(list_transform(o.features, lambda v: v * v)))
              * (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END) * o.features[j] ELSE 0 END)),
        list_transform(range(0, {K}), lambda c: s.pb[c + 1] + CASE WHEN list_sum(list_transform(o.features, lambda v: v * v)) > 0 THEN
              least(1.0, greatest(0.0, 1 - (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END)
                   * (list_sum(list_transform(range(1, {D + 1}), lambda q: s.pw[c + 1][q] * o.features[q])) + s.pb[c + 1]))
                   / list_sum(list_transform(o.features, lambda v: v * v)))
              * (CASE WHEN o.label = c THEN 1.0 ELSE -1.0 END) ELSE 0 END)
      FROM steps s JOIN ordered o ON o.i = s.i + 1),
    final AS (SELECT * FROM steps ORDER BY i DESC LIMIT 1)
    SELECT 'sgd' AS model, CAST(c - 1 AS INTEGER) AS slot, final.i AS n, sw[c] AS vec, sb[c] AS bias FROM final, range(1, {K + 1}) t(c)
    UNION ALL
    SELECT 'pac', CAST(c - 1 AS INTEGER), final.i, pw[c], pb[c] FROM final, range(1, {K + 1}) t(c)"""


SEQUENTIAL_LINEAR = _sequential_linear()


def _any_case(value: str, vocab: str) -> str:
    """Code of a name of `vocab` that equals `value` but for outer spaces and case."""
    return f"(SELECT min(code) FROM vocab_entries WHERE vocab = '{vocab}' AND lower(value) = lower(trim({value})))"


REPAIRED_INCIDENTS = f"""WITH once AS (
    SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM incidents GROUP BY ALL),
slashed AS (SELECT * REPLACE (
    regexp_replace(regexp_replace(trim(occurred_at),
        '^([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}}) ([0-9]{{2}}:[0-9]{{2}})$', '\\1-\\2-\\3 \\4'),
        '^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ([0-9]{{2}}:[0-9]{{2}})$', '\\3-\\1-\\2 \\4') AS occurred_at) FROM once),
named AS (SELECT row_id, address, x, y, ts, {_any_case('category', 'category')} AS label,
    {_any_case('district', 'district')} AS di,
    coalesce({_any_case('weekday', 'weekday')}, {_any_case('dayname(ts)', 'weekday')}) AS wd,
    coalesce(x BETWEEN -180 AND 180 AND y > -90 AND y < 90, false) AS good FROM {_parsed('slashed')}),
by_address AS (SELECT address, avg(x) AS ax, avg(y) AS ay FROM named WHERE good GROUP BY address),
by_district AS (SELECT di, avg(x) AS dx, avg(y) AS dy FROM named WHERE good GROUP BY di),
placed AS (SELECT n.*, CASE WHEN good THEN x ELSE coalesce(ax, dx) END AS px,
           CASE WHEN good THEN y ELSE coalesce(ay, dy) END AS py
    FROM named n LEFT JOIN by_address USING (address) LEFT JOIN by_district USING (di)),
raw AS ({_features('once', 'row_id', True)})
SELECT p.row_id, p.ts AS occurred, p.label,
    [CAST(wd AS DOUBLE), CAST(di AS DOUBLE), px, py, CAST(hour(ts) AS DOUBLE), CAST(month(ts) AS DOUBLE),
     CAST(year(ts) AS DOUBLE)] AS features,
    (p.label, wd, di, px, py, hour(ts), month(ts), year(ts)) IS DISTINCT FROM
    (r.label, r.features[1], r.features[2], r.features[3], r.features[4], r.features[5], r.features[6], r.features[7])
        AS repaired
FROM placed p JOIN (SELECT DISTINCT * FROM raw) r USING (row_id)
WHERE p.label IS NOT NULL AND wd IS NOT NULL AND di IS NOT NULL AND px IS NOT NULL AND ts IS NOT NULL"""
