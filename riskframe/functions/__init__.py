"""Column expressions for measures, statistics and dates, all evaluated in the JVM."""
