"""Data quality checks that report invalid data and its impact on metrics."""

from cratehouse.plans.quality.audits import (
    category_type_mismatch,
    cleaning_impact,
    dropped_lines_audit,
    header_line_reconciliation,
    late_orders_by_day,
)
from cratehouse.plans.quality.constraints import (
    check_foreign_keys,
    check_primary_keys,
    check_required_values,
    check_stored_text_lengths,
    check_unique_values,
    check_value_limits,
)
from cratehouse.plans.quality.star import check_star_integrity

__all__ = [
    "category_type_mismatch",
    "check_foreign_keys",
    "check_primary_keys",
    "check_required_values",
    "check_star_integrity",
    "check_stored_text_lengths",
    "check_unique_values",
    "check_value_limits",
    "cleaning_impact",
    "dropped_lines_audit",
    "header_line_reconciliation",
    "late_orders_by_day",
]
