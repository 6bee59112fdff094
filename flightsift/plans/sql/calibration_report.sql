SELECT run_id, classifier, CAST(least(floor(10 * probability), 9) AS INT) AS bin, count(*) AS flights,
       avg(probability) AS mean_probability, avg(CAST(label AS DOUBLE)) AS cancelled_share,
       avg((probability - label) * (probability - label)) AS squared_error
FROM model_scores
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
GROUP BY ALL
