"""Sinks that publish results without data loss or duplicates if a run is interrupted or retried."""
