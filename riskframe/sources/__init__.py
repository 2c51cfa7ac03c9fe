"""I/O for input tables, CSV files, saved tables and the shared working directory."""
