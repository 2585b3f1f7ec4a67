"""Readers: tables, text files, message-log records and the file tail source."""
