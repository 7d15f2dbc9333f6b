"""DuckDB statements of what the evaluation jobs return, over ``prediction_log``
(and ``landed_reviews`` for the label audit)."""

SCORED = "SELECT DISTINCT * FROM prediction_log WHERE score IS NOT NULL"

CONFUSION_MATRIX = f"""
WITH s AS ({SCORED}),
runs AS (SELECT DISTINCT run_id FROM s),
frame AS (SELECT run_id, label FROM runs, (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) t(label)),
c AS (
  SELECT run_id, label, count(*) FILTER (WHERE score <= 0.5) AS pred_0,
         count(*) FILTER (WHERE score > 0.5) AS pred_1
  FROM s GROUP BY ALL
)
SELECT frame.run_id, frame.label, coalesce(pred_0, 0) AS pred_0, coalesce(pred_1, 0) AS pred_1
FROM frame LEFT JOIN c USING (run_id, label)
"""

CLASSIFICATION_METRICS = f"""
WITH s AS ({SCORED}),
c AS (
  SELECT run_id, count(*) AS rows,
    count(*) FILTER (WHERE label = 1 AND score > 0.5) AS tp,
    count(*) FILTER (WHERE label <> 1 AND score > 0.5) AS fp,
    count(*) FILTER (WHERE label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (WHERE label <> 1 AND score <= 0.5) AS tn
  FROM s GROUP BY run_id
), m AS (
  SELECT *, (tp + tn)::DOUBLE / nullif(rows, 0) AS accuracy,
    tp::DOUBLE / nullif(tp + fp, 0) AS precision, tp::DOUBLE / nullif(tp + fn, 0) AS recall
  FROM c
)
SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM m
"""


def _auc_by(keys: str) -> str:
    return f"""
WITH s AS ({SCORED}),
per AS (
  SELECT {keys}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM s GROUP BY ALL
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {keys} ORDER BY score
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
  FROM per
)
SELECT {keys}, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0
       THEN sum(pos * (neg_before + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM cum GROUP BY ALL
"""


AREA_UNDER_ROC = _auc_by("run_id")

ROC_CURVE = f"""
WITH s AS ({SCORED}),
per AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM s GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS pos_at_least, sum(neg) OVER w AS neg_at_least,
    sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N
  FROM per WINDOW w AS (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), pts AS (
  SELECT run_id, neg_at_least::DOUBLE / N AS fpr, pos_at_least::DOUBLE / P AS tpr FROM cum WHERE P > 0 AND N > 0
  UNION ALL SELECT DISTINCT run_id, 0.0, 0.0 FROM cum WHERE P > 0 AND N > 0
  UNION ALL SELECT DISTINCT run_id, 1.0, 1.0 FROM cum WHERE P > 0 AND N > 0
)
SELECT DISTINCT run_id, fpr, tpr FROM pts
"""

METRICS_BY_SOURCE_FILE = f"""
WITH s AS ({SCORED}),
acc AS (
  SELECT run_id, source_file, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
    avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM s GROUP BY ALL
), auc AS ({_auc_by("run_id, source_file")})
SELECT acc.*, auc.auc FROM acc LEFT JOIN auc USING (run_id, source_file)
"""

AUDIT_LOGGED_LABELS = r"""
WITH l AS (
  SELECT review_id, source_file,
    CASE WHEN regexp_full_match(trim(star_rating), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(star_rating) AS DOUBLE) END AS rating
  FROM landed_reviews
), f AS (
  SELECT review_id, source_file, count(*) AS n, count(rating) AS rated,
    bool_or(rating > 3) AS any_pos, bool_or(rating <= 3) AS any_neg
  FROM l GROUP BY ALL
), p AS (SELECT DISTINCT * FROM prediction_log)
SELECT p.run_id, p.review_id, p.source_file, p.scored_at, p.label, p.score,
  CASE WHEN f.n IS NULL THEN 'missing_review' WHEN f.rated = 0 THEN 'unrated' ELSE 'label_mismatch' END AS problem
FROM p LEFT JOIN f ON p.review_id = f.review_id AND p.source_file = f.source_file
WHERE f.n IS NULL OR f.rated = 0
   OR NOT coalesce(CASE WHEN p.label = 1 THEN f.any_pos ELSE f.any_neg END, false)
"""

SCORE_DRIFT_BY_RUN = f"""
SELECT run_id, CAST(date_trunc('week', scored_at) AS DATE) AS week, count(*) AS rows, avg(score) AS mean_score,
  avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) AS predicted_positive_share,
  avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS label_positive_share,
  avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({SCORED}) s GROUP BY ALL
"""

PREDICTION_DISAGREEMENTS = f"""
WITH s AS ({SCORED}),
latest AS (
  SELECT run_id, review_id, source_file,
         arg_max(score, (scored_at, score)) AS score
  FROM s GROUP BY ALL
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_reviews,
  count(*) FILTER (WHERE (a.score > 0.5) <> (b.score > 0.5)) AS disagreements,
  (count(*) FILTER (WHERE (a.score > 0.5) <> (b.score > 0.5)))::DOUBLE / count(*) AS disagreement_share,
  avg(abs(a.score - b.score)) AS mean_abs_score_gap
FROM latest a JOIN latest b ON a.review_id = b.review_id AND a.source_file = b.source_file AND a.run_id < b.run_id
GROUP BY ALL
"""
