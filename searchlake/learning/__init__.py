"""Models trained on Spark: query language and section classifiers, fallback translation, forecasts and seasonality."""
