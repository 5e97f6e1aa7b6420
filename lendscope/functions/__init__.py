"""Column expressions built only from Spark's built-in functions, so rows never leave the JVM."""
