"""Result documents and table writers."""

from gridload.sinks.documents import load_factors_document

__all__ = ["load_factors_document"]
