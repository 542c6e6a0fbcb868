"""Column expressions built on Spark's built-in functions, usable in any select, filter or streaming query."""
