"""Reusable DataFrame operators: flows, metro lookup, spatial join, supply, analytics, graphs."""
