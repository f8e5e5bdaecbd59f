"""Web archives in the WARC 1.1 format, with segmented records and chunked HTTP bodies."""

from circulation.llm.warc.reading import read_archives, resolve_revisits
from circulation.llm.warc.writing import PAGE_ID_FIELD, write_archives

__all__ = ["PAGE_ID_FIELD", "read_archives", "resolve_revisits", "write_archives"]
