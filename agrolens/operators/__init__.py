"""Reusable DataFrame operators: ordering, ranking, statistics, quality and geometry."""
