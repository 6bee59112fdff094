WITH cleaned AS (
  SELECT coalesce(record_id, 0) AS record_id,
       FlightDate,
       coalesce(Airline, 'unknown') AS Airline,
       coalesce(Origin, 'unknown') AS Origin,
       coalesce(Dest, 'unknown') AS Dest,
       Cancelled,
       Diverted,
       coalesce(CRSDepTime, 0) AS CRSDepTime,
       coalesce(DepTime, 0) AS DepTime,
       coalesce(DepDelayMinutes, 0) AS DepDelayMinutes,
       coalesce(DepDelay, 0) AS DepDelay,
       coalesce(ArrTime, 0) AS ArrTime,
       coalesce(ArrDelayMinutes, 0) AS ArrDelayMinutes,
       coalesce(AirTime, 0) AS AirTime,
       coalesce(CRSElapsedTime, 0) AS CRSElapsedTime,
       coalesce(ActualElapsedTime, 0) AS ActualElapsedTime,
       coalesce(Distance, 0) AS Distance,
       coalesce(Year, 0) AS Year,
       coalesce(Quarter, 0) AS Quarter,
       coalesce(Month, 0) AS Month,
       coalesce(DayofMonth, 0) AS DayofMonth,
       coalesce(DayOfWeek, 0) AS DayOfWeek,
       coalesce(Marketing_Airline_Network, 'unknown') AS Marketing_Airline_Network,
       coalesce(Operated_or_Branded_Code_Share_Partners, 'unknown') AS Operated_or_Branded_Code_Share_Partners,
       coalesce(DOT_ID_Marketing_Airline, 0) AS DOT_ID_Marketing_Airline,
       coalesce(IATA_Code_Marketing_Airline, 'unknown') AS IATA_Code_Marketing_Airline,
       coalesce(Flight_Number_Marketing_Airline, 0) AS Flight_Number_Marketing_Airline,
       coalesce(Operating_Airline, 'unknown') AS Operating_Airline,
       coalesce(DOT_ID_Operating_Airline, 0) AS DOT_ID_Operating_Airline,
       coalesce(IATA_Code_Operating_Airline, 'unknown') AS IATA_Code_Operating_Airline,
       coalesce(Tail_Number, 'unknown') AS Tail_Number,
       coalesce(Flight_Number_Operating_Airline, 0) AS Flight_Number_Operating_Airline,
       coalesce(OriginAirportID, 0) AS OriginAirportID,
       coalesce(OriginAirportSeqID, 0) AS OriginAirportSeqID,
       coalesce(OriginCityMarketID, 0) AS OriginCityMarketID,
       coalesce(OriginCityName, 'unknown') AS OriginCityName,
       coalesce(OriginState, 'unknown') AS OriginState,
       coalesce(OriginStateFips, 0) AS OriginStateFips,
       coalesce(OriginStateName, 'unknown') AS OriginStateName,
       coalesce(OriginWac, 0) AS OriginWac,
       coalesce(DestAirportID, 0) AS DestAirportID,
       coalesce(DestAirportSeqID, 0) AS DestAirportSeqID,
       coalesce(DestCityMarketID, 0) AS DestCityMarketID,
       coalesce(DestCityName, 'unknown') AS DestCityName,
       coalesce(DestState, 'unknown') AS DestState,
       coalesce(DestStateFips, 0) AS DestStateFips,
       coalesce(DestStateName, 'unknown') AS DestStateName,
       coalesce(DestWac, 0) AS DestWac,
       coalesce(DepDel15, 0) AS DepDel15,
       coalesce(DepartureDelayGroups, 0) AS DepartureDelayGroups,
       coalesce(DepTimeBlk, 'unknown') AS DepTimeBlk,
       coalesce(TaxiOut, 0) AS TaxiOut,
       coalesce(WheelsOff, 0) AS WheelsOff,
       coalesce(WheelsOn, 0) AS WheelsOn,
       coalesce(TaxiIn, 0) AS TaxiIn,
       coalesce(CRSArrTime, 0) AS CRSArrTime,
       coalesce(ArrDelay, 0) AS ArrDelay,
       coalesce(ArrDel15, 0) AS ArrDel15,
       coalesce(ArrivalDelayGroups, 0) AS ArrivalDelayGroups,
       coalesce(ArrTimeBlk, 'unknown') AS ArrTimeBlk,
       coalesce(DistanceGroup, 0) AS DistanceGroup,
       coalesce(DivAirportLandings, 0) AS DivAirportLandings
  FROM flight_records),
labelled AS (
  SELECT *, CASE WHEN Cancelled THEN 1 ELSE 0 END AS label FROM cleaned),
sided AS (SELECT *, CASE WHEN (('0x' || substr(md5('split:42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END AS side FROM labelled),
trainrows AS (SELECT * FROM sided WHERE side = 'train'),
testrows AS (SELECT * FROM sided WHERE side = 'test'),
tc AS (SELECT count_if(label = 0) AS n0, count_if(label = 1) AS n1 FROM trainrows),
tr AS (SELECT n0, n1, CAST(n0 AS DOUBLE) / nullif(n1, 0) AS ratio FROM tc),
train_copies AS (SELECT 'train' AS side, record_id, label,
  CASE WHEN label = 1 AND (SELECT n0 FROM tr) > 0 AND (SELECT n1 FROM tr) > 0
    THEN CAST(floor((SELECT ratio FROM tr)) AS BIGINT) + CASE WHEN (('0x' || substr(md5('oversample:42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < (SELECT ratio FROM tr) - floor((SELECT ratio FROM tr)) THEN 1 ELSE 0 END
    ELSE 1 END AS copies FROM trainrows),
test_copies AS (SELECT 'test' AS side, record_id, label, 1 AS copies FROM testrows),
prepared AS (SELECT side, record_id, label, sum(copies) AS copies FROM
  (SELECT * FROM train_copies UNION ALL SELECT * FROM test_copies) GROUP BY ALL HAVING sum(copies) > 0),
c AS (SELECT count_if(label = 0) AS n0, count_if(label = 1) AS n1 FROM labelled),
r AS (SELECT n0, n1, CAST(n0 AS DOUBLE) / nullif(n1, 0) AS ratio FROM c),
per_row AS (SELECT record_id, label, CASE WHEN label = 1 AND (SELECT n0 FROM r) > 0 AND (SELECT n1 FROM r) > 0
  THEN CAST(floor((SELECT ratio FROM r)) AS BIGINT) + CASE WHEN (('0x' || substr(md5('oversample:42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < (SELECT ratio FROM r) - floor((SELECT ratio FROM r)) THEN 1 ELSE 0 END
  ELSE 1 END AS copies FROM labelled),
copies AS (SELECT record_id, label, j FROM per_row, generate_series(1, copies) AS g(j) WHERE copies > 0),
bsided AS (SELECT record_id, label, CASE WHEN (('0x' || substr(md5('split:42:' || CAST((CAST(record_id AS VARCHAR) || ':' || CAST(j AS VARCHAR)) AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END AS side FROM copies),
before_split AS (SELECT side, record_id, label, count(*) AS copies FROM bsided GROUP BY ALL),
audit_src AS (SELECT 'train_only' AS mode, * FROM prepared UNION ALL SELECT 'before_split' AS mode, * FROM before_split),
test_rec AS (SELECT mode, record_id, max(label) AS label FROM audit_src WHERE side = 'test' GROUP BY ALL),
train_rec AS (SELECT DISTINCT mode, record_id FROM audit_src WHERE side = 'train')
SELECT t.mode, count(*) AS test_records, count_if(t.label = 1) AS test_positive_records,
  count_if(r.record_id IS NOT NULL) AS leaked_records,
  CAST(count_if(r.record_id IS NOT NULL) AS DOUBLE) / nullif(count(*), 0) AS leaked_share
FROM test_rec t LEFT JOIN train_rec r USING (mode, record_id) GROUP BY t.mode
