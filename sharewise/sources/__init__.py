"""Readers and writers: delivered lines, text files, CSV reports."""
