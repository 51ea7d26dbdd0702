"""Readers and writers: files, message topics and catalog tables."""
