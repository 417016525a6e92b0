"""Access governance for a document catalog, built on Spark."""

from grantbook.errors import RequestRefused
from grantbook.sources.catalog import Catalog
from grantbook.sources.output import read_output
from grantbook.sources.requests import read_requests

__all__ = ["Catalog", "RequestRefused", "read_output", "read_requests"]
