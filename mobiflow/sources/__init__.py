"""Scans of landed tables and raw deliveries, file-name parsing, the landing log and sinks."""
