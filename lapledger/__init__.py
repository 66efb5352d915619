"""Season analytics for motor racing on Spark: tables, features, models and reports."""
