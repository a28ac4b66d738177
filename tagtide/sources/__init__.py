"""Readers and writers: input tables, the gzip archive and topic directories."""
