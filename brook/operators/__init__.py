"""Batch operators: running aggregates, windows, joins, routing and layout."""
