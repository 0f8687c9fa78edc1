"""Column expressions and small text helpers. Nothing here triggers a Spark job."""
