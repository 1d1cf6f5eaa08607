"""Indexing, keyword search and ranking of large text collections on Apache Spark."""

from termloom.operators.indexing import Index, index_corpus
from termloom.operators.scoring import rank, search, search_all
from termloom.sources.corpus import Corpus
from termloom.sources.text_files import read_text_files

__all__ = [
    "Corpus",
    "Index",
    "index_corpus",
    "rank",
    "read_text_files",
    "search",
    "search_all",
]
