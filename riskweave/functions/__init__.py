"""Column expressions for defining features. All of them run natively in the JVM."""
