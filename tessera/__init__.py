"""tessera: a word-to-document index and dense-vector toolkit built on Spark DataFrames.

Text side: turn lines of text files (or a document table) into an inverted index of
lower-cased words with document counts, ordered posting lists and sharded text export,
plus the statistics, lookups and incremental maintenance a search team runs on it.

Vector side: load, validate, compare, aggregate, cluster (k-means) and export tables of
fixed-width numeric vectors.

Every operator takes and returns DataFrames and is expressed with built-in Spark SQL
functions so that Catalyst plans it and whole-stage code generation runs it.
"""

__version__ = "0.1.0"
