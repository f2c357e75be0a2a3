"""Readers and writers: landed tables and JSON, CSV exports, topics."""
