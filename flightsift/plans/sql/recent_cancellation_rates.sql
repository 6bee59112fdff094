WITH flights AS (
  SELECT DISTINCT record_id, FlightDate, Origin, Dest, Operating_Airline, coalesce(Cancelled, false) AS hit
  FROM (SELECT record_id, FlightDate, Origin, Dest, Operating_Airline, Cancelled FROM flight_records
        UNION ALL SELECT record_id, FlightDate, Origin, Dest, Operating_Airline, Cancelled FROM later_flight_records)
), days AS (
  SELECT DISTINCT FlightDate AS day, Origin, Dest, Operating_Airline FROM flights
), by_origin AS (
  SELECT d.Origin, d.day, avg(CAST(f.hit AS INT)) AS origin_rate
  FROM (SELECT DISTINCT Origin, day FROM days) d JOIN flights f ON f.Origin = d.Origin AND f.FlightDate BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
), by_dest AS (
  SELECT d.Dest, d.day, avg(CAST(f.hit AS INT)) AS dest_rate
  FROM (SELECT DISTINCT Dest, day FROM days) d JOIN flights f ON f.Dest = d.Dest AND f.FlightDate BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
), by_airline AS (
  SELECT d.Operating_Airline, d.day, avg(CAST(f.hit AS INT)) AS airline_rate
  FROM (SELECT DISTINCT Operating_Airline, day FROM days) d
  JOIN flights f ON f.Operating_Airline = d.Operating_Airline AND f.FlightDate BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
)
SELECT record_id, origin_rate, dest_rate, airline_rate
FROM flights f
LEFT JOIN by_origin o ON o.Origin = f.Origin AND o.day = f.FlightDate
LEFT JOIN by_dest d ON d.Dest = f.Dest AND d.day = f.FlightDate
LEFT JOIN by_airline a ON a.Operating_Airline = f.Operating_Airline AND a.day = f.FlightDate
