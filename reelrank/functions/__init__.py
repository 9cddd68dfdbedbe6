"""Column expressions for titles, timestamps, vectors and filters. All of them run in the JVM."""
