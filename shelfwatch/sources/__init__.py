"""Readers and writers: declared-schema scans and the job outputs."""
