"""Column expressions: event time, value rules and report text."""
