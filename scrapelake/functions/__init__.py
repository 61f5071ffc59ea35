"""Column expressions: time conversion, value parsing and JSON encoding/decoding."""
