"""Change procedures that validate and apply requests in batches.

A batch has the same result as applying its requests one at a time in ``request_id`` order. The one
exception is that a request cannot reference an id generated in the same batch, since no caller
could know it yet.
"""
