"""Machine learning models trained on the catalog. Each is evaluated on held-out data."""
