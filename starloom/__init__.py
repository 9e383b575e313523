"""Starloom: Spark jobs that turn a music service's raw logs into a star schema and report on it."""

__version__ = "0.1.0"
