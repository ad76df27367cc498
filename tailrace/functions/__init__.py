"""Column expressions: exact rounding, calendar keys and column naming."""
