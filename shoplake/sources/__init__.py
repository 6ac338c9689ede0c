"""Sources and sinks: topics, the raw zone, stored tables and scratch space."""
