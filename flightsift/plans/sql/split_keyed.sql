SELECT record_id, CASE WHEN (('0x' || substr(md5('split:42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END AS side FROM flight_records
