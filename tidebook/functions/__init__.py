"""Column expressions for timestamps, amounts and JSON values. All run natively in the JVM."""
