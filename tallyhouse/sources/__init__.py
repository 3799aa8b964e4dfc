"""Data sources and sinks: raw extracts, stored tables, reports and connectors."""
