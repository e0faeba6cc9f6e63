"""Table-level operators: aggregation, month comparison, keyed maintenance, regression, reports."""
