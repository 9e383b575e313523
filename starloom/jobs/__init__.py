"""End-to-end batch jobs that load input files into validated star schema tables."""
