"""Directory lookups, document lists, predicates and search, for one id or a batch of requests."""
