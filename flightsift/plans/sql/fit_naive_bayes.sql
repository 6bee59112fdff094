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
tlong AS (UNPIVOT (SELECT Airline, Origin, Dest, Marketing_Airline_Network, Operated_or_Branded_Code_Share_Partners, IATA_Code_Marketing_Airline, Operating_Airline, IATA_Code_Operating_Airline, Tail_Number, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, DepTimeBlk, ArrTimeBlk FROM trainrows) ON Airline, Origin, Dest, Marketing_Airline_Network, Operated_or_Branded_Code_Share_Partners, IATA_Code_Marketing_Airline, Operating_Airline, IATA_Code_Operating_Airline, Tail_Number, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, DepTimeBlk, ArrTimeBlk INTO NAME column_name VALUE value),
tcounts AS (SELECT column_name, value, count(*) AS frequency FROM tlong GROUP BY ALL),
tdict AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS category_index FROM tcounts),
tsizes AS (SELECT column_name, count(*) AS n FROM tdict GROUP BY ALL),
tenc AS (SELECT t.record_id, t.label, t.side, t.* EXCLUDE (record_id, label, side), coalesce(d_Operating_Airline.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Operating_Airline')) AS Operating_Airline_index, coalesce(d_Origin.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Origin')) AS Origin_index, coalesce(d_Tail_Number.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Tail_Number')) AS Tail_Number_index, coalesce(d_DepTimeBlk.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'DepTimeBlk')) AS DepTimeBlk_index
 FROM sided t
LEFT JOIN tdict d_Operating_Airline ON d_Operating_Airline.column_name = 'Operating_Airline' AND d_Operating_Airline.value = t.Operating_Airline
LEFT JOIN tdict d_Origin ON d_Origin.column_name = 'Origin' AND d_Origin.value = t.Origin
LEFT JOIN tdict d_Tail_Number ON d_Tail_Number.column_name = 'Tail_Number' AND d_Tail_Number.value = t.Tail_Number
LEFT JOIN tdict d_DepTimeBlk ON d_DepTimeBlk.column_name = 'DepTimeBlk' AND d_DepTimeBlk.value = t.DepTimeBlk),
tclamped AS (SELECT record_id, label, side, CASE WHEN DepTime IS NULL OR isnan(CAST(DepTime AS DOUBLE)) OR isinf(CAST(DepTime AS DOUBLE)) OR DepTime < 0 THEN 0.0 ELSE CAST(DepTime AS DOUBLE) END AS DepTime, CASE WHEN DepDelay IS NULL OR isnan(CAST(DepDelay AS DOUBLE)) OR isinf(CAST(DepDelay AS DOUBLE)) OR DepDelay < 0 THEN 0.0 ELSE CAST(DepDelay AS DOUBLE) END AS DepDelay, CASE WHEN TaxiOut IS NULL OR isnan(CAST(TaxiOut AS DOUBLE)) OR isinf(CAST(TaxiOut AS DOUBLE)) OR TaxiOut < 0 THEN 0.0 ELSE CAST(TaxiOut AS DOUBLE) END AS TaxiOut, CASE WHEN WheelsOff IS NULL OR isnan(CAST(WheelsOff AS DOUBLE)) OR isinf(CAST(WheelsOff AS DOUBLE)) OR WheelsOff < 0 THEN 0.0 ELSE CAST(WheelsOff AS DOUBLE) END AS WheelsOff, CASE WHEN WheelsOn IS NULL OR isnan(CAST(WheelsOn AS DOUBLE)) OR isinf(CAST(WheelsOn AS DOUBLE)) OR WheelsOn < 0 THEN 0.0 ELSE CAST(WheelsOn AS DOUBLE) END AS WheelsOn, CASE WHEN TaxiIn IS NULL OR isnan(CAST(TaxiIn AS DOUBLE)) OR isinf(CAST(TaxiIn AS DOUBLE)) OR TaxiIn < 0 THEN 0.0 ELSE CAST(TaxiIn AS DOUBLE) END AS TaxiIn, CASE WHEN ArrTime IS NULL OR isnan(CAST(ArrTime AS DOUBLE)) OR isinf(CAST(ArrTime AS DOUBLE)) OR ArrTime < 0 THEN 0.0 ELSE CAST(ArrTime AS DOUBLE) END AS ArrTime, CASE WHEN ArrDelay IS NULL OR isnan(CAST(ArrDelay AS DOUBLE)) OR isinf(CAST(ArrDelay AS DOUBLE)) OR ArrDelay < 0 THEN 0.0 ELSE CAST(ArrDelay AS DOUBLE) END AS ArrDelay, CASE WHEN AirTime IS NULL OR isnan(CAST(AirTime AS DOUBLE)) OR isinf(CAST(AirTime AS DOUBLE)) OR AirTime < 0 THEN 0.0 ELSE CAST(AirTime AS DOUBLE) END AS AirTime, CASE WHEN ActualElapsedTime IS NULL OR isnan(CAST(ActualElapsedTime AS DOUBLE)) OR isinf(CAST(ActualElapsedTime AS DOUBLE)) OR ActualElapsedTime < 0 THEN 0.0 ELSE CAST(ActualElapsedTime AS DOUBLE) END AS ActualElapsedTime, CASE WHEN DepDelayMinutes IS NULL OR isnan(CAST(DepDelayMinutes AS DOUBLE)) OR isinf(CAST(DepDelayMinutes AS DOUBLE)) OR DepDelayMinutes < 0 THEN 0.0 ELSE CAST(DepDelayMinutes AS DOUBLE) END AS DepDelayMinutes, CASE WHEN ArrDelayMinutes IS NULL OR isnan(CAST(ArrDelayMinutes AS DOUBLE)) OR isinf(CAST(ArrDelayMinutes AS DOUBLE)) OR ArrDelayMinutes < 0 THEN 0.0 ELSE CAST(ArrDelayMinutes AS DOUBLE) END AS ArrDelayMinutes, CASE WHEN DepDel15 IS NULL OR isnan(CAST(DepDel15 AS DOUBLE)) OR isinf(CAST(DepDel15 AS DOUBLE)) OR DepDel15 < 0 THEN 0.0 ELSE CAST(DepDel15 AS DOUBLE) END AS DepDel15, CASE WHEN ArrDel15 IS NULL OR isnan(CAST(ArrDel15 AS DOUBLE)) OR isinf(CAST(ArrDel15 AS DOUBLE)) OR ArrDel15 < 0 THEN 0.0 ELSE CAST(ArrDel15 AS DOUBLE) END AS ArrDel15, CASE WHEN DepartureDelayGroups IS NULL OR isnan(CAST(DepartureDelayGroups AS DOUBLE)) OR isinf(CAST(DepartureDelayGroups AS DOUBLE)) OR DepartureDelayGroups < 0 THEN 0.0 ELSE CAST(DepartureDelayGroups AS DOUBLE) END AS DepartureDelayGroups, CASE WHEN ArrivalDelayGroups IS NULL OR isnan(CAST(ArrivalDelayGroups AS DOUBLE)) OR isinf(CAST(ArrivalDelayGroups AS DOUBLE)) OR ArrivalDelayGroups < 0 THEN 0.0 ELSE CAST(ArrivalDelayGroups AS DOUBLE) END AS ArrivalDelayGroups, CASE WHEN DivAirportLandings IS NULL OR isnan(CAST(DivAirportLandings AS DOUBLE)) OR isinf(CAST(DivAirportLandings AS DOUBLE)) OR DivAirportLandings < 0 THEN 0.0 ELSE CAST(DivAirportLandings AS DOUBLE) END AS DivAirportLandings, CASE WHEN Month IS NULL OR isnan(CAST(Month AS DOUBLE)) OR isinf(CAST(Month AS DOUBLE)) OR Month < 0 THEN 0.0 ELSE CAST(Month AS DOUBLE) END AS Month, CASE WHEN DayofMonth IS NULL OR isnan(CAST(DayofMonth AS DOUBLE)) OR isinf(CAST(DayofMonth AS DOUBLE)) OR DayofMonth < 0 THEN 0.0 ELSE CAST(DayofMonth AS DOUBLE) END AS DayofMonth, CASE WHEN DayOfWeek IS NULL OR isnan(CAST(DayOfWeek AS DOUBLE)) OR isinf(CAST(DayOfWeek AS DOUBLE)) OR DayOfWeek < 0 THEN 0.0 ELSE CAST(DayOfWeek AS DOUBLE) END AS DayOfWeek, CASE WHEN CRSDepTime IS NULL OR isnan(CAST(CRSDepTime AS DOUBLE)) OR isinf(CAST(CRSDepTime AS DOUBLE)) OR CRSDepTime < 0 THEN 0.0 ELSE CAST(CRSDepTime AS DOUBLE) END AS CRSDepTime, CASE WHEN CRSArrTime IS NULL OR isnan(CAST(CRSArrTime AS DOUBLE)) OR isinf(CAST(CRSArrTime AS DOUBLE)) OR CRSArrTime < 0 THEN 0.0 ELSE CAST(CRSArrTime AS DOUBLE) END AS CRSArrTime, CASE WHEN Distance IS NULL OR isnan(CAST(Distance AS DOUBLE)) OR isinf(CAST(Distance AS DOUBLE)) OR Distance < 0 THEN 0.0 ELSE CAST(Distance AS DOUBLE) END AS Distance, CASE WHEN Operating_Airline_index IS NULL OR isnan(CAST(Operating_Airline_index AS DOUBLE)) OR isinf(CAST(Operating_Airline_index AS DOUBLE)) OR Operating_Airline_index < 0 THEN 0.0 ELSE CAST(Operating_Airline_index AS DOUBLE) END AS Operating_Airline_index, CASE WHEN Origin_index IS NULL OR isnan(CAST(Origin_index AS DOUBLE)) OR isinf(CAST(Origin_index AS DOUBLE)) OR Origin_index < 0 THEN 0.0 ELSE CAST(Origin_index AS DOUBLE) END AS Origin_index, CASE WHEN Tail_Number_index IS NULL OR isnan(CAST(Tail_Number_index AS DOUBLE)) OR isinf(CAST(Tail_Number_index AS DOUBLE)) OR Tail_Number_index < 0 THEN 0.0 ELSE CAST(Tail_Number_index AS DOUBLE) END AS Tail_Number_index, CASE WHEN DepTimeBlk_index IS NULL OR isnan(CAST(DepTimeBlk_index AS DOUBLE)) OR isinf(CAST(DepTimeBlk_index AS DOUBLE)) OR DepTimeBlk_index < 0 THEN 0.0 ELSE CAST(DepTimeBlk_index AS DOUBLE) END AS DepTimeBlk_index FROM tenc),
tc AS (SELECT count_if(label = 0) AS n0, count_if(label = 1) AS n1 FROM trainrows),
tr AS (SELECT n0, n1, CAST(n0 AS DOUBLE) / nullif(n1, 0) AS ratio FROM tc),
train_x AS (SELECT c.*, CASE WHEN label = 1 AND (SELECT n0 FROM tr) > 0 AND (SELECT n1 FROM tr) > 0
    THEN CAST(floor((SELECT ratio FROM tr)) AS BIGINT) + CASE WHEN (('0x' || substr(md5('oversample:42:' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0) < (SELECT ratio FROM tr) - floor((SELECT ratio FROM tr)) THEN 1 ELSE 0 END
    ELSE 1 END AS w FROM tclamped c WHERE side = 'train'),
nb_long AS (UNPIVOT (SELECT label, w, DepTime, DepDelay, TaxiOut, WheelsOff, WheelsOn, TaxiIn, ArrTime, ArrDelay, AirTime, ActualElapsedTime, DepDelayMinutes, ArrDelayMinutes, DepDel15, ArrDel15, DepartureDelayGroups, ArrivalDelayGroups, DivAirportLandings, Month, DayofMonth, DayOfWeek, CRSDepTime, CRSArrTime, Distance, Operating_Airline_index, Origin_index, Tail_Number_index, DepTimeBlk_index FROM train_x) ON DepTime, DepDelay, TaxiOut, WheelsOff, WheelsOn, TaxiIn, ArrTime, ArrDelay, AirTime, ActualElapsedTime, DepDelayMinutes, ArrDelayMinutes, DepDel15, ArrDel15, DepartureDelayGroups, ArrivalDelayGroups, DivAirportLandings, Month, DayofMonth, DayOfWeek, CRSDepTime, CRSArrTime, Distance, Operating_Airline_index, Origin_index, Tail_Number_index, DepTimeBlk_index INTO NAME feature VALUE x),
sums AS (SELECT label, feature, sum(x * w) AS s_cj FROM nb_long GROUP BY ALL),
class_n AS (SELECT label, sum(w) AS n_c FROM train_x GROUP BY ALL),
class_s AS (SELECT label, sum(s_cj) AS s_c FROM sums GROUP BY ALL),
params AS (SELECT s.label, s.feature, ln((n.n_c + 1) / ((SELECT sum(n_c) FROM class_n) + 2)) AS log_prior,
  ln((s.s_cj + 1) / (cs.s_c + 27)) AS log_weight
  FROM sums s JOIN class_n n USING (label) JOIN class_s cs USING (label))
SELECT CAST(label AS INTEGER) AS label, feature, log_prior, log_weight FROM params
