"""Column expressions. All use built-in Spark functions, so they run inside the JVM."""
