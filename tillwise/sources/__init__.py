"""I/O for tables, CSV exports, saved models, run reports and staging directories."""
