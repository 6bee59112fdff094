WITH raw AS (SELECT * EXCLUDE (_c62), CASE WHEN Cancelled THEN 1 ELSE 0 END AS label FROM flight_records),
rawlong AS (UNPIVOT (SELECT Airline, Origin, Dest, Marketing_Airline_Network, Operated_or_Branded_Code_Share_Partners, IATA_Code_Marketing_Airline, Operating_Airline, IATA_Code_Operating_Airline, Tail_Number, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, DepTimeBlk, ArrTimeBlk FROM raw) ON Airline, Origin, Dest, Marketing_Airline_Network, Operated_or_Branded_Code_Share_Partners, IATA_Code_Marketing_Airline, Operating_Airline, IATA_Code_Operating_Airline, Tail_Number, OriginCityName, OriginState, OriginStateName, DestCityName, DestState, DestStateName, DepTimeBlk, ArrTimeBlk INTO NAME column_name VALUE value),
rcounts AS (SELECT column_name, value, count(*) AS frequency FROM rawlong WHERE value IS NOT NULL GROUP BY ALL),
rdict AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS category_index FROM rcounts),
complete AS (SELECT * FROM raw WHERE Airline IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND Marketing_Airline_Network IS NOT NULL AND Operated_or_Branded_Code_Share_Partners IS NOT NULL AND IATA_Code_Marketing_Airline IS NOT NULL AND Operating_Airline IS NOT NULL AND IATA_Code_Operating_Airline IS NOT NULL AND Tail_Number IS NOT NULL AND OriginCityName IS NOT NULL AND OriginState IS NOT NULL AND OriginStateName IS NOT NULL AND DestCityName IS NOT NULL AND DestState IS NOT NULL AND DestStateName IS NOT NULL AND DepTimeBlk IS NOT NULL AND ArrTimeBlk IS NOT NULL)
SELECT t.record_id,
       d0.category_index AS Airline_index,
       d1.category_index AS Origin_index,
       d2.category_index AS Dest_index,
       d3.category_index AS Marketing_Airline_Network_index,
       d4.category_index AS Operated_or_Branded_Code_Share_Partners_index,
       d5.category_index AS IATA_Code_Marketing_Airline_index,
       d6.category_index AS Operating_Airline_index,
       d7.category_index AS IATA_Code_Operating_Airline_index,
       d8.category_index AS Tail_Number_index,
       d9.category_index AS OriginCityName_index,
       d10.category_index AS OriginState_index,
       d11.category_index AS OriginStateName_index,
       d12.category_index AS DestCityName_index,
       d13.category_index AS DestState_index,
       d14.category_index AS DestStateName_index,
       d15.category_index AS DepTimeBlk_index,
       d16.category_index AS ArrTimeBlk_index
FROM complete t
LEFT JOIN rdict d0 ON d0.column_name = 'Airline' AND d0.value = t.Airline
LEFT JOIN rdict d1 ON d1.column_name = 'Origin' AND d1.value = t.Origin
LEFT JOIN rdict d2 ON d2.column_name = 'Dest' AND d2.value = t.Dest
LEFT JOIN rdict d3 ON d3.column_name = 'Marketing_Airline_Network' AND d3.value = t.Marketing_Airline_Network
LEFT JOIN rdict d4 ON d4.column_name = 'Operated_or_Branded_Code_Share_Partners' AND d4.value = t.Operated_or_Branded_Code_Share_Partners
LEFT JOIN rdict d5 ON d5.column_name = 'IATA_Code_Marketing_Airline' AND d5.value = t.IATA_Code_Marketing_Airline
LEFT JOIN rdict d6 ON d6.column_name = 'Operating_Airline' AND d6.value = t.Operating_Airline
LEFT JOIN rdict d7 ON d7.column_name = 'IATA_Code_Operating_Airline' AND d7.value = t.IATA_Code_Operating_Airline
LEFT JOIN rdict d8 ON d8.column_name = 'Tail_Number' AND d8.value = t.Tail_Number
LEFT JOIN rdict d9 ON d9.column_name = 'OriginCityName' AND d9.value = t.OriginCityName
LEFT JOIN rdict d10 ON d10.column_name = 'OriginState' AND d10.value = t.OriginState
LEFT JOIN rdict d11 ON d11.column_name = 'OriginStateName' AND d11.value = t.OriginStateName
LEFT JOIN rdict d12 ON d12.column_name = 'DestCityName' AND d12.value = t.DestCityName
LEFT JOIN rdict d13 ON d13.column_name = 'DestState' AND d13.value = t.DestState
LEFT JOIN rdict d14 ON d14.column_name = 'DestStateName' AND d14.value = t.DestStateName
LEFT JOIN rdict d15 ON d15.column_name = 'DepTimeBlk' AND d15.value = t.DepTimeBlk
LEFT JOIN rdict d16 ON d16.column_name = 'ArrTimeBlk' AND d16.value = t.ArrTimeBlk
