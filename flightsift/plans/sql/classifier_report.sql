WITH counts AS (SELECT run_id, classifier,
  count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
  count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 0 AND prediction = 0) AS tn
  FROM model_scores GROUP BY ALL),
rates AS (SELECT *, CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall FROM counts),
rates2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM rates),
auc_cells AS (SELECT run_id, classifier, coalesce(probability, raw_score) AS score, count_if(label = 0) AS n0, count_if(label = 1) AS n1
  FROM model_scores WHERE coalesce(probability, raw_score) IS NOT NULL GROUP BY ALL),
auc_below AS (SELECT *, coalesce(sum(n0) OVER (PARTITION BY run_id, classifier ORDER BY score
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below0 FROM auc_cells),
auc AS (SELECT run_id, classifier, CAST(sum(n1) AS BIGINT) AS positives, CAST(sum(n0) AS BIGINT) AS negatives,
  CASE WHEN sum(n1) > 0 AND sum(n0) > 0 THEN sum(n1 * (below0 + 0.5 * n0)) / (sum(n1) * sum(n0)) END AS auc
  FROM auc_below GROUP BY ALL)
SELECT r.run_id, r.classifier, a.auc, r.accuracy, r.precision, r.recall, r.f1, r.tp, r.fp, r.fn, r.tn
FROM rates2 r LEFT JOIN auc a USING (run_id, classifier)
