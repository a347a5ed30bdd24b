"""Column expressions: timestamp arithmetic, lenient parsers, CSV fields and window frames."""
