"""Sinks: CSV file sets and warehouse tables."""

from canopy.sinks.csv import write_csv

__all__ = [ "write_csv"]
