"""Table schemas and readers, JDBC extraction, report sinks and the work folder."""
