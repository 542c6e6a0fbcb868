"""Data profiling and quality checks for the loaded search log and its country lookup."""
