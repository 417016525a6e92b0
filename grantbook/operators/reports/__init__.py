"""Reports on grants held, grants issued and document storage usage."""
