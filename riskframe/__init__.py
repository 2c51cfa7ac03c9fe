"""Feature engineering and stacked default-risk scoring on Apache Spark."""
