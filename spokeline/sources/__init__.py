"""Sources and sinks: data folders, CSV files, message topics and catalog tables."""
