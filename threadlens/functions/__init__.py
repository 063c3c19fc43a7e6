"""Column expressions: event time, reference patterns, text cleaning, JSON messages."""
