WITH scored AS (
  SELECT DISTINCT run_id, classifier, record_id, label, prediction, coalesce(probability, raw_score) AS score FROM model_scores
), flights AS (
  SELECT DISTINCT record_id, Operating_Airline, Origin, CAST("Month" AS VARCHAR) AS "Month" FROM flight_records
), segments AS (
  SELECT run_id, classifier, dimension, value, label, prediction, score
  FROM scored JOIN (UNPIVOT flights ON Operating_Airline, Origin, "Month" INTO NAME dimension VALUE value) USING (record_id)
), placed AS (
  SELECT *, rank() OVER (PARTITION BY run_id, classifier, dimension, value ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, classifier, dimension, value, score) - 1) / 2.0 AS place
  FROM segments
)
SELECT run_id, classifier, dimension, value, count(*) AS flights, count_if(label = 1) AS cancelled,
       count_if(label = 1 AND prediction = 0) AS missed, count_if(label = 0 AND prediction = 1) AS false_alarms,
       CASE WHEN count_if(label = 1) = 0 THEN 0 ELSE count_if(label = 1 AND prediction = 1) / count_if(label = 1) END AS recall,
       CASE WHEN count_if(label = 1) > 0 AND count_if(label = 0) > 0
            THEN (sum(place) FILTER (label = 1) - count_if(label = 1) * (count_if(label = 1) + 1) / 2.0)
                 / (count_if(label = 1) * count_if(label = 0)) END AS auc
FROM placed
GROUP BY run_id, classifier, dimension, value
