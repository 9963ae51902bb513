"""Column expressions: dates, hazard rules, batch keys and text helpers, all run in the JVM."""
