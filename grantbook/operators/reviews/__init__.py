"""Validation of stored data against access rules, the audit log and version history."""
