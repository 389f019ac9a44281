"""Table operators: cleansing, deduplication, profiling, joins and distinct counts."""

from canopy.operators.cleanse import (
    AUDIT_COLUMNS,
    TIME_COLUMNS,
    clean_text_columns,
    cleanse_table,
    coerce_types,
    count_duplicate_rows,
    default_audit_timestamps,
    drop_duplicate_rows,
    empty_strings_to_null,
    fill_fact_sentinel,
    fill_nulls_by_type,
    parse_time_columns,
    truncate_floats,
)
from canopy.operators.columns import drop_columns, project_columns, rename_columns
from canopy.operators.distinct import approx_distinct_counts, attach_distinct_counts, distinct_count_row
from canopy.operators.joins import (
    full_outer_join,
    inner_product,
    left_lookup_join,
    outer_product,
    product_join,
    side_counts,
)
from canopy.operators.profile import profile_table

__all__ = [
    "AUDIT_COLUMNS",
    "TIME_COLUMNS",
    "approx_distinct_counts",
    "attach_distinct_counts",
    "clean_text_columns",
    "cleanse_table",
    "coerce_types",
    "count_duplicate_rows",
    "default_audit_timestamps",
    "distinct_count_row",
    "drop_columns",
    "drop_duplicate_rows",
    "empty_strings_to_null",
    "fill_fact_sentinel",
    "fill_nulls_by_type",
    "full_outer_join",
    "inner_product",
    "left_lookup_join",
    "outer_product",
    "parse_time_columns",
    "product_join",
    "profile_table",
    "project_columns",
    "rename_columns",
    "side_counts",
    "truncate_floats",
]
