"""Statistical models. Spark aggregates the data; only fixed-size summaries are passed to NumPy."""
