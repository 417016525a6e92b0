"""Readers and writers for catalogue snapshots, request journals and committed output folders."""
