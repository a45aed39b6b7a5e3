"""Column expressions composed of Spark built-in functions and evaluated in the JVM."""
