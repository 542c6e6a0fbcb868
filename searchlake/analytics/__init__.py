"""Search analytics: demand, trends and estimates computed from the report and the search log."""
