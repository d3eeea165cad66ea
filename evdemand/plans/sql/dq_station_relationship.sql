-- needs: fact_charging_sessions
-- Sessions whose station is missing from the station register.
SELECT session_id, station_id
FROM fact_charging_sessions f
WHERE station_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = f.station_id)
