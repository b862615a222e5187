"""Column expressions that standardise the parsing of strings, numbers, periods and keys."""
