"""Column expressions: decoding, strict JSON, ISO timestamps, exact money sums."""
