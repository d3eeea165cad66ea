-- needs: fact_charging_sessions
-- Revenue by (tier, station), by tier and in total; a null tier is its own tier.
SELECT CASE grouping(pricing_tier, station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'tier' ELSE 'total' END AS grouping_level,
       pricing_tier, station_id, sum(estimated_revenue) AS revenue, CAST(count(*) AS BIGINT) AS sessions
FROM fact_charging_sessions
GROUP BY ROLLUP (pricing_tier, station_id)
