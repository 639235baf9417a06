"""Data I/O: table schemas, CSV import and export, and resumable outputs."""
