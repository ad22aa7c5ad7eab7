"""DataFrame-level operators: filters, distributions, versions, profiling, graph search
and order-aware helpers."""

from flowlens.operators.distributions import (
    box_outliers,
    box_stats,
    exact_quantiles,
    group_median,
    rank_groups_by_median,
)
from flowlens.operators.graph import hops_from
from flowlens.operators.ordering import replicate_rows, running_max_before, value_chunk, with_arrival_position
from flowlens.operators.profile import table_profile
from flowlens.operators.relational import filter_equals, filter_not_equals, order_columns
from flowlens.operators.versions import as_of, latest_per_key, version_history

__all__ = [
    "as_of",
    "box_outliers",
    "box_stats",
    "exact_quantiles",
    "filter_equals",
    "filter_not_equals",
    "group_median",
    "hops_from",
    "latest_per_key",
    "order_columns",
    "rank_groups_by_median",
    "replicate_rows",
    "running_max_before",
    "table_profile",
    "value_chunk",
    "version_history",
    "with_arrival_position",
]
