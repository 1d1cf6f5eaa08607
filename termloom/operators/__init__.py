"""DataFrame transformations over corpora, indexes and query tables."""
