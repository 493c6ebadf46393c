"""Statistical models fitted to the tables. Spark aggregates the rows; the driver only handles a few coefficients."""
