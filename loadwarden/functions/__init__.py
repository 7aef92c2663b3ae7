"""Column expressions used across the operators: paths, UTC time parts, exact sums, CSV fields."""
from loadwarden.functions.paths import (
    canonical_path,
    canonical_source,
    is_csv_name,
    names_no_file,
    parent_folder,
)
from loadwarden.functions.sums import exact_double_sum, exact_long_sum, id_sum
from loadwarden.functions.times import micros_to_hours, utc_date, utc_label, utc_month

__all__ = [
    "canonical_path",
    "canonical_source",
    "exact_double_sum",
    "exact_long_sum",
    "id_sum",
    "is_csv_name",
    "micros_to_hours",
    "names_no_file",
    "parent_folder",
    "utc_date",
    "utc_label",
    "utc_month",
]
