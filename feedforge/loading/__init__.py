"""Load pipeline: select export files, build documents with content signatures, and merge them into keyed stores."""

from feedforge.loading.ledger import RunLog, catch_up
from feedforge.loading.loader import Loader
from feedforge.loading.reports import LoadReport
from feedforge.loading.stores import DocumentStore

__all__ = ["DocumentStore", "LoadReport", "Loader", "RunLog", "catch_up"]
