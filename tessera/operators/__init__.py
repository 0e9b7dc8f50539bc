"""DataFrame-to-DataFrame operators: postings, statistics, search, sketches, vectors, clustering."""
