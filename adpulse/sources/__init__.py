"""Readers and writers: tables, files, topics and streaming sinks."""
