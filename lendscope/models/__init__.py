"""Models trained on the loan portfolio. All loan-level scans run in Spark; only small aggregates are collected."""
