"""Scans and sinks: corpus tables, raw files, CSV indexes, archives, listing pages and serving stores."""
