"""Daily per-city reporting for a bike-sharing business, as Spark jobs."""
