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
slong AS (UNPIVOT str ON Airline, Origin, Dest, Marketing_Airline_Network, Operated_or_Branded_Code_Share_Partners, IATA_Code_Marketing_Airline, Operating_Airline, IATA_Code_Operating_Airline, Tail_Number, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, DepTimeBlk, ArrTimeBlk INTO NAME column_name VALUE value)
SELECT column_name AS feature, value, count_if(label = 0) AS negatives, count_if(label = 1) AS positives
FROM slong GROUP BY ALL
