"""DataFrame -> DataFrame operators, all built from Spark built-in expressions."""
