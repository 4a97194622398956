"""Column expressions for timestamps, attribute values and JSON. All of them run natively in the JVM."""
