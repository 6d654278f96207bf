"""Spending analytics: totals, trends, price benchmarks and market concentration."""
