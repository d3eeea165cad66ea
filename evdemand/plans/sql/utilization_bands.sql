-- needs: station_snapshot
-- Red above 80, yellow above 60, otherwise (and for null) green.
SELECT station_id, utilization_pct,
       CASE WHEN utilization_pct > 80 THEN 'red' WHEN utilization_pct > 60 THEN 'yellow' ELSE 'green' END AS band
FROM station_snapshot
