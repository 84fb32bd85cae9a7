"""Iterative graph algorithms built on DataFrame joins. Loops truncate lineage via the shared checkpoint directory."""
