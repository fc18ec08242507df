"""Column expressions: link extraction and line parsers."""
