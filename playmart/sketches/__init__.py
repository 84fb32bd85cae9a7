"""Approximate queries using bounded-size data sketches."""
