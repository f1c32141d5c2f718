"""Column expressions: calendar buckets, missing-value rules, projection and polygon measures."""
