"""Column expressions for the platform's value formats. All of them run inside the JVM."""
