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
num AS (SELECT label, CAST(CRSDepTime AS DOUBLE) AS CRSDepTime,
       CAST(DepTime AS DOUBLE) AS DepTime,
       CAST(DepDelayMinutes AS DOUBLE) AS DepDelayMinutes,
       CAST(DepDelay AS DOUBLE) AS DepDelay,
       CAST(ArrTime AS DOUBLE) AS ArrTime,
       CAST(ArrDelayMinutes AS DOUBLE) AS ArrDelayMinutes,
       CAST(AirTime AS DOUBLE) AS AirTime,
       CAST(CRSElapsedTime AS DOUBLE) AS CRSElapsedTime,
       CAST(ActualElapsedTime AS DOUBLE) AS ActualElapsedTime,
       CAST(Distance AS DOUBLE) AS Distance,
       CAST(Year AS DOUBLE) AS Year,
       CAST(Quarter AS DOUBLE) AS Quarter,
       CAST(Month AS DOUBLE) AS Month,
       CAST(DayofMonth AS DOUBLE) AS DayofMonth,
       CAST(DayOfWeek AS DOUBLE) AS DayOfWeek,
       CAST(DOT_ID_Marketing_Airline AS DOUBLE) AS DOT_ID_Marketing_Airline,
       CAST(Flight_Number_Marketing_Airline AS DOUBLE) AS Flight_Number_Marketing_Airline,
       CAST(DOT_ID_Operating_Airline AS DOUBLE) AS DOT_ID_Operating_Airline,
       CAST(Flight_Number_Operating_Airline AS DOUBLE) AS Flight_Number_Operating_Airline,
       CAST(OriginAirportID AS DOUBLE) AS OriginAirportID,
       CAST(OriginAirportSeqID AS DOUBLE) AS OriginAirportSeqID,
       CAST(OriginCityMarketID AS DOUBLE) AS OriginCityMarketID,
       CAST(OriginStateFips AS DOUBLE) AS OriginStateFips,
       CAST(OriginWac AS DOUBLE) AS OriginWac,
       CAST(DestAirportID AS DOUBLE) AS DestAirportID,
       CAST(DestAirportSeqID AS DOUBLE) AS DestAirportSeqID,
       CAST(DestCityMarketID AS DOUBLE) AS DestCityMarketID,
       CAST(DestStateFips AS DOUBLE) AS DestStateFips,
       CAST(DestWac AS DOUBLE) AS DestWac,
       CAST(DepDel15 AS DOUBLE) AS DepDel15,
       CAST(DepartureDelayGroups AS DOUBLE) AS DepartureDelayGroups,
       CAST(TaxiOut AS DOUBLE) AS TaxiOut,
       CAST(WheelsOff AS DOUBLE) AS WheelsOff,
       CAST(WheelsOn AS DOUBLE) AS WheelsOn,
       CAST(TaxiIn AS DOUBLE) AS TaxiIn,
       CAST(CRSArrTime AS DOUBLE) AS CRSArrTime,
       CAST(ArrDelay AS DOUBLE) AS ArrDelay,
       CAST(ArrDel15 AS DOUBLE) AS ArrDel15,
       CAST(ArrivalDelayGroups AS DOUBLE) AS ArrivalDelayGroups,
       CAST(DistanceGroup AS DOUBLE) AS DistanceGroup,
       CAST(DivAirportLandings AS DOUBLE) AS DivAirportLandings FROM labelled),
long AS (UNPIVOT num ON CRSDepTime, DepTime, DepDelayMinutes, DepDelay, ArrTime, ArrDelayMinutes, AirTime, CRSElapsedTime, ActualElapsedTime, Distance, Year, Quarter, Month, DayofMonth, DayOfWeek, DOT_ID_Marketing_Airline, Flight_Number_Marketing_Airline, DOT_ID_Operating_Airline, Flight_Number_Operating_Airline, OriginAirportID, OriginAirportSeqID, OriginCityMarketID, OriginStateFips, OriginWac, DestAirportID, DestAirportSeqID, DestCityMarketID, DestStateFips, DestWac, DepDel15, DepartureDelayGroups, TaxiOut, WheelsOff, WheelsOn, TaxiIn, CRSArrTime, ArrDelay, ArrDel15, ArrivalDelayGroups, DistanceGroup, DivAirportLandings INTO NAME feature VALUE x),
sizes AS (SELECT count_if(label = 0) AS n0, count_if(label = 1) AS n1 FROM labelled),
means AS (SELECT feature, avg(CASE WHEN label = 1 THEN x END) AS m1, avg(CASE WHEN label = 0 THEN x END) AS m0
          FROM long GROUP BY feature),
scored AS (SELECT feature, CASE WHEN (SELECT n0 FROM sizes) > 0 AND (SELECT n1 FROM sizes) > 0
                              THEN abs(m1 - m0) END AS score FROM means)
SELECT feature, score, CASE WHEN score IS NOT NULL THEN CAST(row_number() OVER (
  ORDER BY score IS NULL, score DESC, feature) AS INTEGER) END AS rank FROM scored
