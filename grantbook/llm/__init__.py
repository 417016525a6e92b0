"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` column. Other
columns are ignored unless specified by a parameter, so they never collide with output columns. Null
text is treated as empty, and empty input produces empty output. Each operator's docstring describes
how it handles duplicate or null ``doc_id`` values.
"""
