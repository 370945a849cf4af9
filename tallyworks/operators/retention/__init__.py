"""Cohort, churn, lifetime value and segmentation analysis for the subscription service."""
