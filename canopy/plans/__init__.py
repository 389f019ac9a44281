"""Pipeline plans: the raw and staged layers, the star schema, reports and the full refresh."""

from canopy.plans.layers import database_snapshot, raw_table, stage_tables, staged_name, staged_table
from canopy.plans.star import build_star_schema

__all__ = [
    "build_star_schema",
    "database_snapshot",
    "raw_table",
    "stage_tables",
    "staged_name",
    "staged_table",
]
