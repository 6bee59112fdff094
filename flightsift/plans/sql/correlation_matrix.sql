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
str AS (SELECT label, Airline, Origin, Dest, Marketing_Airline_Network, Operated_or_Branded_Code_Share_Partners, IATA_Code_Marketing_Airline, Operating_Airline, IATA_Code_Operating_Airline, Tail_Number, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, DepTimeBlk, ArrTimeBlk FROM labelled),
slong AS (UNPIVOT str ON Airline, Origin, Dest, Marketing_Airline_Network, Operated_or_Branded_Code_Share_Partners, IATA_Code_Marketing_Airline, Operating_Airline, IATA_Code_Operating_Airline, Tail_Number, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, DepTimeBlk, ArrTimeBlk INTO NAME column_name VALUE value),
counts AS (SELECT column_name, value, count(*) AS frequency FROM slong GROUP BY ALL),
dict AS (SELECT column_name, value, frequency,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS category_index FROM counts),
encoded AS (SELECT t.*, CAST(d0.category_index AS DOUBLE) AS Airline_index,
       CAST(d1.category_index AS DOUBLE) AS Origin_index,
       CAST(d2.category_index AS DOUBLE) AS Dest_index,
       CAST(d3.category_index AS DOUBLE) AS Marketing_Airline_Network_index,
       CAST(d4.category_index AS DOUBLE) AS Operated_or_Branded_Code_Share_Partners_index,
       CAST(d5.category_index AS DOUBLE) AS IATA_Code_Marketing_Airline_index,
       CAST(d6.category_index AS DOUBLE) AS Operating_Airline_index,
       CAST(d7.category_index AS DOUBLE) AS IATA_Code_Operating_Airline_index,
       CAST(d8.category_index AS DOUBLE) AS Tail_Number_index,
       CAST(d9.category_index AS DOUBLE) AS OriginCityName_index,
       CAST(d10.category_index AS DOUBLE) AS OriginState_index,
       CAST(d11.category_index AS DOUBLE) AS OriginStateName_index,
       CAST(d12.category_index AS DOUBLE) AS DestCityName_index,
       CAST(d13.category_index AS DOUBLE) AS DestState_index,
       CAST(d14.category_index AS DOUBLE) AS DestStateName_index,
       CAST(d15.category_index AS DOUBLE) AS DepTimeBlk_index,
       CAST(d16.category_index AS DOUBLE) AS ArrTimeBlk_index
 FROM labelled t
LEFT JOIN dict d0 ON d0.column_name = 'Airline' AND d0.value = t.Airline
LEFT JOIN dict d1 ON d1.column_name = 'Origin' AND d1.value = t.Origin
LEFT JOIN dict d2 ON d2.column_name = 'Dest' AND d2.value = t.Dest
LEFT JOIN dict d3 ON d3.column_name = 'Marketing_Airline_Network' AND d3.value = t.Marketing_Airline_Network
LEFT JOIN dict d4 ON d4.column_name = 'Operated_or_Branded_Code_Share_Partners' AND d4.value = t.Operated_or_Branded_Code_Share_Partners
LEFT JOIN dict d5 ON d5.column_name = 'IATA_Code_Marketing_Airline' AND d5.value = t.IATA_Code_Marketing_Airline
LEFT JOIN dict d6 ON d6.column_name = 'Operating_Airline' AND d6.value = t.Operating_Airline
LEFT JOIN dict d7 ON d7.column_name = 'IATA_Code_Operating_Airline' AND d7.value = t.IATA_Code_Operating_Airline
LEFT JOIN dict d8 ON d8.column_name = 'Tail_Number' AND d8.value = t.Tail_Number
LEFT JOIN dict d9 ON d9.column_name = 'OriginCityName' AND d9.value = t.OriginCityName
LEFT JOIN dict d10 ON d10.column_name = 'OriginState' AND d10.value = t.OriginState
LEFT JOIN dict d11 ON d11.column_name = 'OriginStateName' AND d11.value = t.OriginStateName
LEFT JOIN dict d12 ON d12.column_name = 'DestCityName' AND d12.value = t.DestCityName
LEFT JOIN dict d13 ON d13.column_name = 'DestState' AND d13.value = t.DestState
LEFT JOIN dict d14 ON d14.column_name = 'DestStateName' AND d14.value = t.DestStateName
LEFT JOIN dict d15 ON d15.column_name = 'DepTimeBlk' AND d15.value = t.DepTimeBlk
LEFT JOIN dict d16 ON d16.column_name = 'ArrTimeBlk' AND d16.value = t.ArrTimeBlk),
mwide AS (SELECT row_number() OVER () AS rid, CAST(Airline_index AS DOUBLE) AS Airline_index, CAST(Origin_index AS DOUBLE) AS Origin_index, CAST(Dest_index AS DOUBLE) AS Dest_index, CAST(Marketing_Airline_Network_index AS DOUBLE) AS Marketing_Airline_Network_index, CAST(Operated_or_Branded_Code_Share_Partners_index AS DOUBLE) AS Operated_or_Branded_Code_Share_Partners_index, CAST(IATA_Code_Marketing_Airline_index AS DOUBLE) AS IATA_Code_Marketing_Airline_index, CAST(Operating_Airline_index AS DOUBLE) AS Operating_Airline_index, CAST(IATA_Code_Operating_Airline_index AS DOUBLE) AS IATA_Code_Operating_Airline_index, CAST(Tail_Number_index AS DOUBLE) AS Tail_Number_index, CAST(OriginCityName_index AS DOUBLE) AS OriginCityName_index, CAST(OriginState_index AS DOUBLE) AS OriginState_index, CAST(OriginStateName_index AS DOUBLE) AS OriginStateName_index, CAST(DestCityName_index AS DOUBLE) AS DestCityName_index, CAST(DestState_index AS DOUBLE) AS DestState_index, CAST(DestStateName_index AS DOUBLE) AS DestStateName_index, CAST(DepTimeBlk_index AS DOUBLE) AS DepTimeBlk_index, CAST(ArrTimeBlk_index AS DOUBLE) AS ArrTimeBlk_index, CAST(CRSDepTime AS DOUBLE) AS CRSDepTime, CAST(DepTime AS DOUBLE) AS DepTime, CAST(DepDelayMinutes AS DOUBLE) AS DepDelayMinutes, CAST(DepDelay AS DOUBLE) AS DepDelay, CAST(ArrTime AS DOUBLE) AS ArrTime, CAST(ArrDelayMinutes AS DOUBLE) AS ArrDelayMinutes, CAST(AirTime AS DOUBLE) AS AirTime, CAST(CRSElapsedTime AS DOUBLE) AS CRSElapsedTime, CAST(ActualElapsedTime AS DOUBLE) AS ActualElapsedTime, CAST(Distance AS DOUBLE) AS Distance, CAST(Year AS DOUBLE) AS Year, CAST(Quarter AS DOUBLE) AS Quarter, CAST(Month AS DOUBLE) AS Month, CAST(DayofMonth AS DOUBLE) AS DayofMonth, CAST(DayOfWeek AS DOUBLE) AS DayOfWeek, CAST(DOT_ID_Marketing_Airline AS DOUBLE) AS DOT_ID_Marketing_Airline, CAST(Flight_Number_Marketing_Airline AS DOUBLE) AS Flight_Number_Marketing_Airline, CAST(DOT_ID_Operating_Airline AS DOUBLE) AS DOT_ID_Operating_Airline, CAST(Flight_Number_Operating_Airline AS DOUBLE) AS Flight_Number_Operating_Airline, CAST(OriginAirportID AS DOUBLE) AS OriginAirportID, CAST(OriginAirportSeqID AS DOUBLE) AS OriginAirportSeqID, CAST(OriginCityMarketID AS DOUBLE) AS OriginCityMarketID, CAST(OriginStateFips AS DOUBLE) AS OriginStateFips, CAST(OriginWac AS DOUBLE) AS OriginWac, CAST(DestAirportID AS DOUBLE) AS DestAirportID, CAST(DestAirportSeqID AS DOUBLE) AS DestAirportSeqID, CAST(DestCityMarketID AS DOUBLE) AS DestCityMarketID, CAST(DestStateFips AS DOUBLE) AS DestStateFips, CAST(DestWac AS DOUBLE) AS DestWac, CAST(DepDel15 AS DOUBLE) AS DepDel15, CAST(DepartureDelayGroups AS DOUBLE) AS DepartureDelayGroups, CAST(TaxiOut AS DOUBLE) AS TaxiOut, CAST(WheelsOff AS DOUBLE) AS WheelsOff, CAST(WheelsOn AS DOUBLE) AS WheelsOn, CAST(TaxiIn AS DOUBLE) AS TaxiIn, CAST(CRSArrTime AS DOUBLE) AS CRSArrTime, CAST(ArrDelay AS DOUBLE) AS ArrDelay, CAST(ArrDel15 AS DOUBLE) AS ArrDel15, CAST(ArrivalDelayGroups AS DOUBLE) AS ArrivalDelayGroups, CAST(DistanceGroup AS DOUBLE) AS DistanceGroup, CAST(DivAirportLandings AS DOUBLE) AS DivAirportLandings, CAST(label AS DOUBLE) AS Cancelled FROM encoded),
mlong AS (UNPIVOT mwide ON Airline_index, Origin_index, Dest_index, Marketing_Airline_Network_index, Operated_or_Branded_Code_Share_Partners_index, IATA_Code_Marketing_Airline_index, Operating_Airline_index, IATA_Code_Operating_Airline_index, Tail_Number_index, OriginCityName_index, OriginState_index, OriginStateName_index, DestCityName_index, DestState_index, DestStateName_index, DepTimeBlk_index, ArrTimeBlk_index, CRSDepTime, DepTime, DepDelayMinutes, DepDelay, ArrTime, ArrDelayMinutes, AirTime, CRSElapsedTime, ActualElapsedTime, Distance, Year, Quarter, Month, DayofMonth, DayOfWeek, DOT_ID_Marketing_Airline, Flight_Number_Marketing_Airline, DOT_ID_Operating_Airline, Flight_Number_Operating_Airline, OriginAirportID, OriginAirportSeqID, OriginCityMarketID, OriginStateFips, OriginWac, DestAirportID, DestAirportSeqID, DestCityMarketID, DestStateFips, DestWac, DepDel15, DepartureDelayGroups, TaxiOut, WheelsOff, WheelsOn, TaxiIn, CRSArrTime, ArrDelay, ArrDel15, ArrivalDelayGroups, DistanceGroup, DivAirportLandings, Cancelled INTO NAME feature VALUE x),
health AS (SELECT feature, count_if(NOT isfinite(x)) AS bad, min(x) = max(x) AS constant FROM mlong GROUP BY feature),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b,
          covar_samp(a.x, b.x) / nullif(stddev_samp(a.x) * stddev_samp(b.x), 0) AS r
          FROM mlong a JOIN mlong b USING (rid) GROUP BY ALL)
SELECT feature_a, feature_b,
  CASE WHEN ha.bad > 0 OR hb.bad > 0 OR ha.constant OR hb.constant OR NOT isfinite(r) THEN NULL
       WHEN feature_a = feature_b THEN 1.0 ELSE greatest(-1.0, least(1.0, r)) END AS correlation
FROM pairs JOIN health ha ON ha.feature = feature_a JOIN health hb ON hb.feature = feature_b
