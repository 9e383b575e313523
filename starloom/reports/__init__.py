"""Reports, charts and exports for consumers of the star schema."""
