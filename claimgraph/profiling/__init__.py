"""Data profiling for a claims source and its files, before and after a load."""
