"""Storage layer: tables partitioned by load, data lake directories and shared scratch space."""
