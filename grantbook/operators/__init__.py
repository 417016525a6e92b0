"""Transformations that build DataFrames from a catalog and, in many cases, a table of requests.

In each package, ``queries`` holds the entry points that take a session and a folder, and ``sql``
holds equivalent DuckDB SQL that the tests use as a reference implementation.
"""
