"""Column expressions for parsing and casting JSON records. All of them run in the JVM."""
