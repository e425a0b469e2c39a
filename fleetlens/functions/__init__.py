"""Column expressions with the server's own semantics: exact integer arithmetic, times, text, T-SQL functions."""
