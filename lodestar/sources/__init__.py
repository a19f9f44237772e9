"""Sources and sinks: catalogue tables, landed CSV text, the load warehouse, JDBC."""
