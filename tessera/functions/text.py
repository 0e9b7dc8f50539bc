"""Text expressions: tokens, index words, UTF-16 ordering, the shard hash and index lines.

All of these are built-in Spark SQL expressions, so they run inside the JVM and, except for
the array lambdas noted below, inside whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five delimiters:
# space, tab, line feed, carriage return and form feed. Vertical tab and no-break space
# are not delimiters and stay inside tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; null text gives null (no tokens when exploded).

    ``split(text, '\\s+')`` is not used on purpose: it also splits on vertical tab and yields
    empty strings at the edges.
    """
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def index_word(token: Column | str) -> Column:
    """Lower-case a token the way the index does.

    Spark's ``lower`` applies Unicode full case mapping independent of locale, including the
    final-sigma rule (``ΟΔΟΣ`` -> ``οδος``) and dotted capital I (-> ``i`` + U+0307), and no
    normalization. The five token delimiters are not case-ignorable characters, so lower-casing
    a whole line and then splitting it gives exactly the lower-cased tokens; callers use that
    to make one call per line instead of one per token.
    """
    return F.lower(_col(token))


def utf16_key(s: Column | str) -> Column:
    """Binary sort key that orders strings by UTF-16 code units, as Java's String.compareTo.

    Spark compares strings by UTF-8 bytes, which disagrees with UTF-16 order only when a
    character above U+FFFF meets one in U+E000..U+FFFF; big-endian UTF-16 bytes compare
    exactly like the code units.
    """
    return F.encode(_col(s), "UTF-16BE")


def java_string_hash_shard(word: Column | str, n: int) -> Column:
    """Shard of a word: Java ``String.hashCode`` with the sign bit cleared, modulo ``n``.

    The hash is h = 31*h + u over the UTF-16 code units u, wrapping at 32 bits. Clearing the
    sign bit keeps the low 31 bits, so the fold is carried out modulo 2**31 at every step,
    which never overflows a 64-bit long. Runs once per distinct word, not per token.
    """
    if n < 1:
        raise ValueError("shard count must be at least 1")
    units = F.regexp_extract_all(F.hex(utf16_key(word)), F.lit(".{4}"), 0)
    h = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, u: F.pmod(acc * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(2147483648)),
    )
    return (h % F.lit(n)).cast("int")


def seven_bit_hex(n: Column | str) -> Column:
    """A number of at least 0 in bytes of seven bits, lowest first, as lower-case hex.

    The top bit is set on all bytes but the last: 5 gives ``05`` and 300 gives ``ac02``.
    """
    n = _col(n)
    more = lambda i: F.shiftright(n, 7 * i) > 0
    parts = []
    for i in range(9):
        bits = F.shiftright(n, 7 * i).bitwiseAND(127) + F.when(more(i + 1), 128).otherwise(0) if i < 8 else F.shiftright(n, 56)
        parts.append(F.when(more(i) if i else F.lit(True), F.lower(F.lpad(F.hex(bits), 2, "0"))).otherwise(""))
    return F.concat(*parts)


def index_line(word: Column | str, df: Column | str, postings: Column | str) -> Column:
    """Render one index entry: ``word<TAB>: df : (doc, tf) (doc, tf)``.

    Each posting has one leading space and the line has no trailing space. ``postings`` is an
    array of ``struct<doc, tf>`` already in document order.
    """
    parts = F.transform(
        _col(postings),
        lambda p: F.concat(F.lit(" ("), p["doc"], F.lit(", "), p["tf"].cast("string"), F.lit(")")),
    )
    return F.concat(_col(word), F.lit("\t: "), _col(df).cast("string"), F.lit(" :"), F.array_join(parts, ""))
