WITH ap_cells AS (SELECT run_id, classifier, coalesce(probability, raw_score) AS score, count_if(label = 0) AS n0, count_if(label = 1) AS n1
  FROM model_scores WHERE coalesce(probability, raw_score) IS NOT NULL GROUP BY ALL),
ap_below AS (SELECT *, coalesce(sum(n0) OVER (PARTITION BY run_id, classifier ORDER BY score
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below0 FROM ap_cells),
ap AS (SELECT run_id, classifier, CAST(sum(n1) AS BIGINT) AS positives, CAST(sum(n0) AS BIGINT) AS negatives,
  CASE WHEN sum(n1) > 0 AND sum(n0) > 0 THEN sum(n1 * (below0 + 0.5 * n0)) / (sum(n1) * sum(n0)) END AS auc
  FROM ap_below GROUP BY ALL),
ar_cells AS (SELECT run_id, classifier, raw_score AS score, count_if(label = 0) AS n0, count_if(label = 1) AS n1
  FROM model_scores WHERE raw_score IS NOT NULL GROUP BY ALL),
ar_below AS (SELECT *, coalesce(sum(n0) OVER (PARTITION BY run_id, classifier ORDER BY score
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below0 FROM ar_cells),
ar AS (SELECT run_id, classifier, CAST(sum(n1) AS BIGINT) AS positives, CAST(sum(n0) AS BIGINT) AS negatives,
  CASE WHEN sum(n1) > 0 AND sum(n0) > 0 THEN sum(n1 * (below0 + 0.5 * n0)) / (sum(n1) * sum(n0)) END AS auc
  FROM ar_below GROUP BY ALL)
SELECT ap.run_id, ap.classifier, ap.auc AS auc_probability, ar.auc AS auc_raw, ar.auc - ap.auc AS gap
FROM ap JOIN ar USING (run_id, classifier)
