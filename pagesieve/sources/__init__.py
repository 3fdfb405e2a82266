"""Readers and writers: archives, text lists, count files, the document store and state tables."""
