-- needs: station_pairs
-- Pairs whose reverse exists with a distance more than 0.01 km apart.
SELECT a.focal_station_id, a.neighbor_station_id, a.distance_km AS distance_ab, b.distance_km AS distance_ba
FROM station_pairs a
JOIN station_pairs b ON a.focal_station_id = b.neighbor_station_id AND a.neighbor_station_id = b.focal_station_id
WHERE abs(a.distance_km - b.distance_km) > 0.01
