"""Data quality reports: input profiling, load reconciliation and dimension key checks."""
