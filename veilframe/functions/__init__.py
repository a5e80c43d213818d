"""Column expressions composed of Spark built-in functions, which run in the JVM."""
