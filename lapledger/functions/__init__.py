"""Column expressions. All of them compile to JVM code; none is a Python UDF."""
