SELECT record_id, CASE WHEN Cancelled THEN 1 ELSE 0 END AS label
FROM flight_records
