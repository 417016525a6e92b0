"""Catalogue analytics: department hierarchy, sharing graph, role mining and tag associations."""
