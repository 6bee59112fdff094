WITH names(feature, kind) AS (VALUES
  ('CRSDepTime', 'numeric'),
  ('DepTime', 'numeric'),
  ('DepDelayMinutes', 'numeric'),
  ('DepDelay', 'numeric'),
  ('ArrTime', 'numeric'),
  ('ArrDelayMinutes', 'numeric'),
  ('AirTime', 'numeric'),
  ('CRSElapsedTime', 'numeric'),
  ('ActualElapsedTime', 'numeric'),
  ('Distance', 'numeric'),
  ('Year', 'numeric'),
  ('Quarter', 'numeric'),
  ('Month', 'numeric'),
  ('DayofMonth', 'numeric'),
  ('DayOfWeek', 'numeric'),
  ('DOT_ID_Marketing_Airline', 'numeric'),
  ('Flight_Number_Marketing_Airline', 'numeric'),
  ('DOT_ID_Operating_Airline', 'numeric'),
  ('Flight_Number_Operating_Airline', 'numeric'),
  ('OriginAirportID', 'numeric'),
  ('OriginAirportSeqID', 'numeric'),
  ('OriginCityMarketID', 'numeric'),
  ('OriginStateFips', 'numeric'),
  ('OriginWac', 'numeric'),
  ('DestAirportID', 'numeric'),
  ('DestAirportSeqID', 'numeric'),
  ('DestCityMarketID', 'numeric'),
  ('DestStateFips', 'numeric'),
  ('DestWac', 'numeric'),
  ('DepDel15', 'numeric'),
  ('DepartureDelayGroups', 'numeric'),
  ('TaxiOut', 'numeric'),
  ('WheelsOff', 'numeric'),
  ('WheelsOn', 'numeric'),
  ('TaxiIn', 'numeric'),
  ('CRSArrTime', 'numeric'),
  ('ArrDelay', 'numeric'),
  ('ArrDel15', 'numeric'),
  ('ArrivalDelayGroups', 'numeric'),
  ('DistanceGroup', 'numeric'),
  ('DivAirportLandings', 'numeric'),
  ('Cancelled', 'label'),
  ('Airline_index', 'categorical'),
  ('Origin_index', 'categorical'),
  ('Dest_index', 'categorical'),
  ('Marketing_Airline_Network_index', 'categorical'),
  ('Operated_or_Branded_Code_Share_Partners_index', 'categorical'),
  ('IATA_Code_Marketing_Airline_index', 'categorical'),
  ('Operating_Airline_index', 'categorical'),
  ('IATA_Code_Operating_Airline_index', 'categorical'),
  ('Tail_Number_index', 'categorical'),
  ('OriginCityName_index', 'categorical'),
  ('OriginState_index', 'categorical'),
  ('OriginStateName_index', 'categorical'),
  ('DestCityName_index', 'categorical'),
  ('DestState_index', 'categorical'),
  ('DestStateName_index', 'categorical'),
  ('DepTimeBlk_index', 'categorical'),
  ('ArrTimeBlk_index', 'categorical')),
marked AS (SELECT l.list_name, l.position, l.feature, n.kind,
  row_number() OVER (PARTITION BY l.list_name, l.feature ORDER BY l.position) AS nth
  FROM feature_lists l LEFT JOIN names n ON n.feature = l.feature)
SELECT list_name, position, feature, CASE WHEN kind IS NULL THEN 'unknown' ELSE 'duplicate' END AS problem
FROM marked WHERE kind IS NULL OR nth > 1
