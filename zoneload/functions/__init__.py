"""Column expressions. All use built-in Spark functions and return null instead of raising on malformed text."""
