"""Column-expression helpers: JSON value kinds, ISO-8601 instants, money."""
