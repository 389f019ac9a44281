"""Structured Streaming ingestion of watering events into the raw layer, the dimension and the activity fact, and change logs."""
from canopy.streaming.change_log import read_changed_table, stream_change_log

__all__ = [ "read_changed_table",
           "stream_change_log"]
