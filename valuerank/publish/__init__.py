"""Jobs that publish results for downstream consumers: reports, chart data, the site export and the full refresh."""
