"""Models fitted on demand on data pre-aggregated in Spark."""
