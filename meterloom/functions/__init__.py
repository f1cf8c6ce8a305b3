"""Column expressions for wall-clock time, numbers and text. All of them run in the JVM."""
