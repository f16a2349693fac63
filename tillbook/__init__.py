"""Cleaning, reporting and modelling of a retail shop's raw exports on Apache Spark."""

__version__ = "0.1.0"
