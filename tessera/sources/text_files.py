"""A folder (or glob, or file) of text files as a corpus of ``(doc, line)`` rows.

Spark's text reader ends lines at LF, CR or CRLF, drops a leading byte-order mark, skips
names starting with ``_`` or ``.`` and decodes ``.gz`` files by extension. Bytes that are not
valid UTF-8 are replaced with U+FFFD. The document is the file's base name, extension kept:
Spark reports it URL-encoded except for '+', so '+' is protected before decoding and
``a b+c%.txt`` comes back unchanged. Files with the same base name in different folders are
one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def document_of_file(file_name: F.Column) -> F.Column:
    """The base name of a file from Spark's URL-encoded ``_metadata.file_name``."""
    return F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))


def read_text_files(spark: SparkSession, path: str, *, recursive: bool = False) -> DataFrame:
    """``(doc, line)`` for every line of every visible file under ``path``.

    Plain subfolders beside files are skipped unless ``recursive``; a missing path is an
    error.
    """
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    raw = reader.text(path)
    return raw.select(
        document_of_file(F.col("_metadata.file_name")).alias("doc"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
