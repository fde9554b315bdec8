"""Column expressions for keys, timestamps, events and JSON strings. All of them run in the JVM."""
