"""Sources and sinks: typed table reads, request payloads, JSON, logs, JDBC and uploads."""
