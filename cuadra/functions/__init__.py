"""Column expressions used by the operators; all built-in, so they stay in generated code."""
