"""Trip duration and street speed models, trained with MLlib and Spark aggregations."""
