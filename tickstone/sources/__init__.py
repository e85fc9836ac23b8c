"""Sources and sinks for metric data."""
