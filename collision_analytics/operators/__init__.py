"""Reusable plan pieces shared by the analyses.

``counting``  distinct counts that keep NULL, pair and triple counts per key
``ranking``   global rank bands, per-group extremes, top-k with stable ties
``joins``     existence joins and membership in a computed top list
``skew``      hot keys with a proven bound, joins that broadcast them and shuffle the rest
``graph``     connected components by iterative min-label propagation
"""

from collision_analytics.operators.counting import (
    distinct_count,
    grouped_pair_count,
)
from collision_analytics.operators.joins import having_match, having_match_split, in_top_values

__all__ = [
    "distinct_count",
    "grouped_pair_count",
    "having_match",
    "having_match_split",
    "in_top_values",
]
