"""Column expressions used across the analyses.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so
it stays inside whole-stage code generation on the executors.
"""

from collision_analytics.functions.text import (
    contains_any_case,
    decimal_number,
    has_edge_blank,
    normalized_text,
    whole_number,
)
from collision_analytics.functions.clock import clock_hour, text_timestamp

__all__ = [
    "clock_hour",
    "contains_any_case",
    "decimal_number",
    "has_edge_blank",
    "normalized_text",
    "text_timestamp",
    "whole_number",
]
