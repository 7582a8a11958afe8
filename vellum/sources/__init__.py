"""Readers and writers: declared table schemas, snapshots, CSV reports."""
