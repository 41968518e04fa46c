"""Readers for landed files. Each adds ``feed_id`` (or the extract name) from the file path."""
