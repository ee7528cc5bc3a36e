"""DataFrame-in, DataFrame-out operators: features, ranking and targeting, metrics,
quality reports and approximate aggregates."""
