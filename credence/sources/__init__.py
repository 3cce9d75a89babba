"""Scans and sinks: landed tables, community feeds, the message topic and the post table."""
