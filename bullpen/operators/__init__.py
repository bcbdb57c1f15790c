"""Reusable DataFrame operators: filters, joins, aggregates, sorts, metrics and checks."""
