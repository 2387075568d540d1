"""Column expressions. All of them run in the JVM and support batch and streaming DataFrames."""
