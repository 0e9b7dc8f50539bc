"""Vector expressions over ``array<double>`` columns of a fixed width ``dim``.

The width is a plan-time parameter, so every expression here is unrolled into ``dim`` scalar
terms (``get(v, 0)``, ``get(v, 1)``, ...). Unrolled arithmetic stays inside whole-stage
generated code, whereas array lambdas (``transform``, ``zip_with``, ``aggregate``) are
interpreted row by row. ``get`` returns null past the end of an array instead of failing in
ANSI mode, which the validity checks rely on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_dim(dim: int) -> int:
    if not isinstance(dim, int) or dim < 1:
        raise ValueError(f"vector width must be an integer of at least 1, got {dim!r}")
    return dim


def element(v: Column | str, i: int) -> Column:
    """The ``i``-th (0-based) coordinate widened to double; null when missing."""
    return F.get(_col(v), i).cast("double")


def elements(v: Column | str, dim: int) -> list[Column]:
    return [element(v, i) for i in range(check_dim(dim))]


def has_width(v: Column | str, dim: int) -> Column:
    """True when the array is not null and holds at least ``dim`` elements."""
    v = _col(v)
    return F.coalesce(v.isNotNull() & (F.size(v) >= check_dim(dim)), F.lit(False))


# Widest vector whose checks are unrolled per coordinate; wider ones use one array lambda so
# that generated code stays small.
MAX_UNROLLED_DIM = 16


def _leading(v: Column | str, dim: int) -> Column:
    return F.slice(_col(v), 1, dim).cast("array<double>")


def no_null_elements(v: Column | str, dim: int) -> Column:
    if dim > MAX_UNROLLED_DIM:
        return has_width(v, dim) & F.coalesce(F.forall(_leading(v, dim), lambda x: x.isNotNull()), F.lit(False))
    cond = F.lit(True)
    for x in elements(v, dim):
        cond = cond & x.isNotNull()
    return F.coalesce(cond, F.lit(False))


def all_finite(v: Column | str, dim: int) -> Column:
    """True when the first ``dim`` elements are all finite (not NaN, not infinite, not null).

    Spark orders NaN above every number, so ``abs(x) < inf`` holds exactly for finite x.
    """
    if dim > MAX_UNROLLED_DIM:
        return has_width(v, dim) & F.coalesce(
            F.forall(_leading(v, dim), lambda x: F.abs(x) < F.lit(INF)), F.lit(False)
        )
    cond = F.lit(True)
    for x in elements(v, dim):
        cond = cond & (F.abs(x) < F.lit(INF))
    return F.coalesce(cond, F.lit(False))


def is_usable(v: Column | str, dim: int, *, finite: bool) -> Column:
    """Width and null checks, plus finiteness when ``finite`` (clustering needs it)."""
    cond = has_width(v, dim) & no_null_elements(v, dim)
    if finite:
        cond = cond & all_finite(v, dim)
    return cond


def truncate(v: Column | str, dim: int) -> Column:
    """The first ``dim`` coordinates as ``array<double>`` (float input is widened first)."""
    if dim > MAX_UNROLLED_DIM:
        return _leading(v, check_dim(dim))
    return F.array(*elements(v, dim))


def fill(value: float | Column, dim: int) -> Column:
    """A vector holding ``value`` in all ``dim`` places, such as an origin or an offset."""
    v = value if isinstance(value, Column) else F.lit(float(value))
    return F.array_repeat(v.cast("double"), check_dim(dim))


def _terms(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Sum of (b_i - a_i)^2 folded left to right from 0.0, with no square root."""
    total = F.lit(0.0)
    for x, y in zip(a, b):
        d = y - x
        total = total + d * d
    return total


def squared_distance(a: Column | str, b: Column | str, dim: int) -> Column:
    """Squared Euclidean distance between two vector columns over the first ``dim`` places."""
    return _terms(elements(a, dim), elements(b, dim))


def squared_distance_to(v: Column | str, point: Sequence[float], dim: int) -> Column:
    """Squared distance from a vector column to one fixed vector (a centre or a constant)."""
    check_dim(dim)
    if len(point) < dim:
        raise ValueError(f"fixed vector has {len(point)} values, fewer than dim={dim}")
    return _terms(elements(v, dim), [F.lit(float(c)) for c in point[:dim]])


def double_sql(x: float) -> str:
    """A SQL literal that reads back as exactly the double ``x`` (finite values only)."""
    return f"({float(x)!r}D)"


def squared_distance_to_sql(v: str, point: Sequence[float], dim: int) -> str:
    """SQL text of :func:`squared_distance_to` for a column named ``v``.

    Building the expression as one SQL string costs one call into the JVM, where building it
    from Column objects costs several per term; k-means builds it anew every round.
    """
    check_dim(dim)
    if len(point) < dim:
        raise ValueError(f"fixed vector has {len(point)} values, fewer than dim={dim}")
    total = "0.0D"
    for i, c in enumerate(point[:dim]):
        d = f"({double_sql(c)} - CAST(get(`{v}`, {i}) AS DOUBLE))"
        total = f"({total} + {d} * {d})"
    return total


def add(a: Column | str, b: Column | str, dim: int) -> Column:
    """Element-wise sum of two vector columns."""
    return F.array(*[x + y for x, y in zip(elements(a, dim), elements(b, dim))])


def subtract(a: Column | str, b: Column | str, dim: int) -> Column:
    """Element-wise difference ``a - b``."""
    return F.array(*[x - y for x, y in zip(elements(a, dim), elements(b, dim))])


def scale(v: Column | str, factor: float | Column, dim: int) -> Column:
    """Each coordinate multiplied by ``factor`` (a constant or a column)."""
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    return F.array(*[x * f for x in elements(v, dim)])


def format_four_decimals(v: Column | str, dim: int) -> Column:
    """Vector text: each coordinate with four decimals followed by one space, the last too.

    ``format_string`` uses Java's formatter with the US locale: half-up rounding of the
    shortest decimal that reads back as the same double (0.03125 -> 0.0313), '.' as the
    mark, no grouping, ``-0.0000`` kept, and ``NaN`` / ``Infinity`` / ``-Infinity``.
    """
    return F.format_string("%.4f " * check_dim(dim), *elements(v, dim))
