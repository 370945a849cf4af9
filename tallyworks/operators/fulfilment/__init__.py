"""On-time performance, lead time and cost metrics for warehouses and carriers."""
