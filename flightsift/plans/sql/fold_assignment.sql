SELECT record_id, CAST(floor(5 * (('0x' || substr(md5('fold:42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)) AS INTEGER) AS fold
FROM flight_records WHERE (('0x' || substr(md5('split:42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7
