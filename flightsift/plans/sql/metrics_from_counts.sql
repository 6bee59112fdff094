WITH counts AS (SELECT DISTINCT run_id, classifier, CAST(TP AS BIGINT) AS tp, CAST(FP AS BIGINT) AS fp,
  CAST(FN AS BIGINT) AS fn, CAST(TN AS BIGINT) AS tn FROM confusion_counts),
rates AS (SELECT *, CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall FROM counts),
rates2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM rates)
SELECT run_id, classifier, tp, fp, fn, tn, accuracy, precision, recall, f1 FROM rates2
