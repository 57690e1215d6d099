"""Spark jobs and analytics for the saved pages, responses and logs of a programming-contest site."""

__version__ = "0.1.0"
