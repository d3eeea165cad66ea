"""evdemand: EV-charging demand analytics on Apache Spark.

Charger telemetry, weather responses and grid price files go in; staged
events, charging sessions, 15-minute station utilization, neighbour demand
features, anomaly flags, data-quality checks and a utilization model come out.
Every job is a composition of DataFrame operations so Catalyst plans it and
the cluster runs it; the library never funnels a table through the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
