"""Reusable DataFrame operators: deduplication, joins, aggregates, windows,
reshaping and profiling statistics.  Each takes column names as arguments and
returns a DataFrame; none collects table data to the driver."""
