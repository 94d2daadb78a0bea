"""Table schemas and readers, CSV-line parsing, landing-folder scans and sinks."""
