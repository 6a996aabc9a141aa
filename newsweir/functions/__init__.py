"""Column expressions for row-level logic, all evaluated in the JVM."""
