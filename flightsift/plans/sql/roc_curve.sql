WITH cells AS (SELECT run_id, classifier, coalesce(probability, raw_score) AS score, count_if(label = 0) AS n0, count_if(label = 1) AS n1
  FROM model_scores WHERE coalesce(probability, raw_score) IS NOT NULL GROUP BY ALL),
cum AS (SELECT *, sum(n0) OVER w AS fp, sum(n1) OVER w AS tp,
  sum(n0) OVER (PARTITION BY run_id, classifier) AS neg, sum(n1) OVER (PARTITION BY run_id, classifier) AS pos
  FROM cells WINDOW w AS (PARTITION BY run_id, classifier ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, classifier, score AS threshold, CAST(tp AS DOUBLE) / nullif(pos, 0) AS tpr,
  CAST(fp AS DOUBLE) / nullif(neg, 0) AS fpr FROM cum
