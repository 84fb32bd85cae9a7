"""Storage I/O: JSON feeds, Parquet datasets, warehouse tables and scratch space."""
