"""A PySpark warehouse for a music service's listening log and song catalogue."""

__version__ = "0.1.0"
