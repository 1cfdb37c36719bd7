"""Data I/O: schema definitions, source connectors, sinks and shared storage."""
