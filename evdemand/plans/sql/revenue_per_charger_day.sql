-- needs: fact_charging_sessions
-- Session revenue / (distinct chargers x the 30 days of the default calendar).
SELECT station_id, sum(estimated_revenue) AS total_revenue,
       CAST(count(DISTINCT charger_id) AS BIGINT) AS chargers,
       CAST(30 AS BIGINT) AS calendar_days,
       sum(estimated_revenue) / nullif(count(DISTINCT charger_id) * 30, 0) AS revenue_per_charger_day
FROM fact_charging_sessions
GROUP BY station_id
