"""Column expressions. All run in the JVM and return null for invalid input instead of failing."""
