"""Batch jobs that read source data, apply the plans and write output tables."""
