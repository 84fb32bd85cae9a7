"""Data quality checks for source feeds, staging tables and rows dropped from the star schema."""
