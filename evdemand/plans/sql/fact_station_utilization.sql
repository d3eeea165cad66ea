-- needs: station_utilization_15min, spatial_demand_features, stage_weather, stage_grid_prices
-- Every utilization row with neighbour features (defaults when absent) and
-- the weather and grid price stamped exactly at the slot start.
SELECT u.station_id, u.timestamp_15min, u.active_sessions, u.avg_power_kw, u.peak_power_kw, u.total_power_kw,
       u.available_connectors, u.utilization_pct, u.hour_of_day, u.day_of_week, u.is_weekend,
       coalesce(f.nearby_avg_utilization, 0.0) AS nearby_avg_utilization,
       coalesce(f.nearby_weighted_avg_utilization, 0.0) AS nearby_weighted_avg_utilization,
       coalesce(f.nearby_station_count, 0) AS nearby_station_count,
       coalesce(f.nearby_available_capacity_kw, 0.0) AS nearby_available_capacity_kw,
       coalesce(f.nearby_max_utilization, 0.0) AS nearby_max_utilization,
       coalesce(f.cluster_saturation_pct, 0.0) AS cluster_saturation_pct,
       coalesce(f.nearest_neighbor_km, 999.9) AS nearest_neighbor_km,
       coalesce(f.isolation_score, 1.0) AS isolation_score,
       w.temperature_c, w.precipitation_mm, w.wind_speed_kmh,
       p.price_per_kwh_usd, p.is_peak_hour
FROM station_utilization_15min u
LEFT JOIN spatial_demand_features f USING (station_id, timestamp_15min)
LEFT JOIN stations s ON s.station_id = u.station_id
LEFT JOIN stage_weather w ON w.region_id = s.grid_region AND w.reading_timestamp = u.timestamp_15min
LEFT JOIN stage_grid_prices p ON p.zone_id = s.utility_zone AND p.pricing_timestamp = u.timestamp_15min
