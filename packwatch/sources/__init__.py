"""Table sources and sinks: declared schemas, scans, partition writers."""
