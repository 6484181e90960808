"""Reusable DataFrame operators: site-scoped joins, row picks, ranking, history merges."""
