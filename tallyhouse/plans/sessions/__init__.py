"""Web sessions: traffic message decoding, sessionization and reporting."""
