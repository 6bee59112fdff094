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
tsizes AS (SELECT column_name, count(*) AS n FROM tdict GROUP BY ALL)
SELECT t.record_id,
       coalesce(d0.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Airline')) AS Airline_index,
       coalesce(d1.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Origin')) AS Origin_index,
       coalesce(d2.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Dest')) AS Dest_index,
       coalesce(d3.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Marketing_Airline_Network')) AS Marketing_Airline_Network_index,
       coalesce(d4.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Operated_or_Branded_Code_Share_Partners')) AS Operated_or_Branded_Code_Share_Partners_index,
       coalesce(d5.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'IATA_Code_Marketing_Airline')) AS IATA_Code_Marketing_Airline_index,
       coalesce(d6.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Operating_Airline')) AS Operating_Airline_index,
       coalesce(d7.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'IATA_Code_Operating_Airline')) AS IATA_Code_Operating_Airline_index,
       coalesce(d8.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'Tail_Number')) AS Tail_Number_index,
       coalesce(d9.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'OriginCityName')) AS OriginCityName_index,
       coalesce(d10.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'OriginState')) AS OriginState_index,
       coalesce(d11.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'OriginStateName')) AS OriginStateName_index,
       coalesce(d12.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'DestCityName')) AS DestCityName_index,
       coalesce(d13.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'DestState')) AS DestState_index,
       coalesce(d14.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'DestStateName')) AS DestStateName_index,
       coalesce(d15.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'DepTimeBlk')) AS DepTimeBlk_index,
       coalesce(d16.category_index, (SELECT CAST(n AS DOUBLE) FROM tsizes WHERE column_name = 'ArrTimeBlk')) AS ArrTimeBlk_index
FROM testrows t
LEFT JOIN tdict d0 ON d0.column_name = 'Airline' AND d0.value = t.Airline
LEFT JOIN tdict d1 ON d1.column_name = 'Origin' AND d1.value = t.Origin
LEFT JOIN tdict d2 ON d2.column_name = 'Dest' AND d2.value = t.Dest
LEFT JOIN tdict d3 ON d3.column_name = 'Marketing_Airline_Network' AND d3.value = t.Marketing_Airline_Network
LEFT JOIN tdict d4 ON d4.column_name = 'Operated_or_Branded_Code_Share_Partners' AND d4.value = t.Operated_or_Branded_Code_Share_Partners
LEFT JOIN tdict d5 ON d5.column_name = 'IATA_Code_Marketing_Airline' AND d5.value = t.IATA_Code_Marketing_Airline
LEFT JOIN tdict d6 ON d6.column_name = 'Operating_Airline' AND d6.value = t.Operating_Airline
LEFT JOIN tdict d7 ON d7.column_name = 'IATA_Code_Operating_Airline' AND d7.value = t.IATA_Code_Operating_Airline
LEFT JOIN tdict d8 ON d8.column_name = 'Tail_Number' AND d8.value = t.Tail_Number
LEFT JOIN tdict d9 ON d9.column_name = 'OriginCityName' AND d9.value = t.OriginCityName
LEFT JOIN tdict d10 ON d10.column_name = 'OriginState' AND d10.value = t.OriginState
LEFT JOIN tdict d11 ON d11.column_name = 'OriginStateName' AND d11.value = t.OriginStateName
LEFT JOIN tdict d12 ON d12.column_name = 'DestCityName' AND d12.value = t.DestCityName
LEFT JOIN tdict d13 ON d13.column_name = 'DestState' AND d13.value = t.DestState
LEFT JOIN tdict d14 ON d14.column_name = 'DestStateName' AND d14.value = t.DestStateName
LEFT JOIN tdict d15 ON d15.column_name = 'DepTimeBlk' AND d15.value = t.DepTimeBlk
LEFT JOIN tdict d16 ON d16.column_name = 'ArrTimeBlk' AND d16.value = t.ArrTimeBlk
