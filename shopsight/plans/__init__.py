"""End-to-end jobs and per-result queries over a folder of input tables."""
