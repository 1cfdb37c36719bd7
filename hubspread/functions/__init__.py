"""Column expressions for market time, labels and statistics. All of them run in the JVM."""
