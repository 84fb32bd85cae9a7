"""Batch jobs that load the warehouse: staging, the star schema, full runs and incremental updates."""
