"""Sources and sinks: files, versioned tables, databases and message topics."""
