"""Data quality checks that can fail a load, and audits that diagnose data issues."""
