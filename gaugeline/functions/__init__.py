"""Column expressions for timestamps, topics, measures and message formats."""
