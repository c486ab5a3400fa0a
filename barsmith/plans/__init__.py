"""End-to-end batch jobs. Each takes DataFrames and a warehouse, publishes its tables there, and is safe to rerun."""
