"""Build, update, audit and deliver the search report."""
