"""Data sources and sinks: files, named tables, databases and the shared scratch directory."""
