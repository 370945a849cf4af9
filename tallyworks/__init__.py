"""Sales, subscription, fulfilment and data quality analytics on Spark."""
