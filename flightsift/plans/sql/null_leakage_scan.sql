WITH labelled AS (
  SELECT *, CASE WHEN Cancelled THEN 1 ELSE 0 END AS __label FROM flight_records),
flags AS (
  UNPIVOT (SELECT __label, COLUMNS(lambda c: c NOT IN ('record_id', 'Cancelled', '__label')) IS NULL FROM labelled)
  ON COLUMNS(lambda c: c <> '__label') INTO NAME feature VALUE is_null),
counts AS (
  SELECT feature, count_if(__label = 1) AS positive_rows, count_if(__label = 0) AS negative_rows,
         count_if(__label = 1 AND is_null) AS pos_nulls, count_if(__label = 0 AND is_null) AS neg_nulls
  FROM flags GROUP BY feature)
SELECT feature, positive_rows, negative_rows,
       CAST(pos_nulls AS DOUBLE) / nullif(positive_rows, 0) AS null_share_positive,
       CAST(neg_nulls AS DOUBLE) / nullif(negative_rows, 0) AS null_share_negative,
       coalesce(CAST(pos_nulls AS DOUBLE) / nullif(positive_rows, 0) >= 0.99
                AND CAST(neg_nulls AS DOUBLE) / nullif(negative_rows, 0) <= 0.01, false) AS leaks
FROM counts
