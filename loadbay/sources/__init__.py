"""Readers for stored tables and for CSV exports, in a folder or in an archive table."""
