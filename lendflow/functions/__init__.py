"""Column expressions: JSON decoding, event time, scorecard rules and key hashing."""
