"""Personal data in texts: exact patterns, and further spans found by weak supervision.

Fixed patterns give the base spans. Looser patterns give candidates, on which several labelers
vote: the exact pattern, checksums and ranges, gazetteers, the words before the span, and what
touches it. Nobody labels a span by hand: expectation-maximisation over the counts of all vote
combinations in the corpus estimates how reliable each labeler is and how likely each
combination means personal data. A logistic classifier over votes and the span's form learns
from those likelihoods and decides. Both fits see every candidate of the corpus, as counts of
at most a few thousand different combinations.

Defined cases: null and empty texts have no spans; repeated rows get equal spans; without
candidates nothing is added. Positions count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import save

KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind:int,start:int,stop:int,code:int>"
ACCEPT = 0.9

DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A run of digits that fails at its first digit fails at all others, so each run is tried once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE = (
    re.compile(r"\b[A-Za-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+"),
    re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"),
    re.compile(r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])"),
    re.compile(r"(?<![0-9+])(?:\(0?[0-9]{2,4}\)|0?[0-9]{2,4})[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"),
)
CONTEXT = re.compile(r"\b(e-?mail|mail|contact|write|ip|server|address|host|card|visa|pay|phone|tel|call|fax|mobile)\b", re.I)
AGAINST = re.compile(r"\b(version|isbn|order|invoice|id|ref|page|section|figure|total)\b", re.I)
# Endings of mail domains in general use; those of countries are all the endings of two letters.
MAIL_ENDINGS = (
    "aero", "app", "asia", "biz", "blog", "cat", "cloud", "com", "coop", "dev", "edu", "email", "eus", "gal", "gov",
    "info", "int", "jobs", "live", "mil", "mobi", "museum", "name", "net", "online", "org", "post", "pro", "shop",
    "site", "store", "tech", "tel", "travel", "world", "xyz",
)
# Card issuers: first and last value of a number's first four digits, and the lengths in use.
CARD_ISSUERS = (
    (2221, 2720, (16,)),  # Mastercard
    (3000, 3059, (14, 16, 19)),  # Diners Club
    (3400, 3499, (15,)),  # American Express
    (3528, 3589, (16, 17, 18, 19)),  # JCB
    (3600, 3699, (14, 16, 19)),  # Diners Club
    (3700, 3799, (15,)),  # American Express
    (3800, 3999, (14, 16, 19)),  # Diners Club
    (4000, 4999, (13, 16, 19)),  # Visa
    (5000, 5099, (13, 14, 15, 16, 17, 18, 19)),  # Maestro
    (5100, 5599, (16,)),  # Mastercard
    (5600, 5899, (13, 14, 15, 16, 17, 18, 19)),  # Maestro
    (6011, 6011, (16, 17, 18, 19)),  # Discover
    (6200, 6299, (16, 17, 18, 19)),  # UnionPay
    (6440, 6599, (16, 17, 18, 19)),  # Discover
)
NO, YES, SILENT = 0, 1, 2
VOTERS, FORMS = 5, 8


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the fixed patterns, leftmost first and without overlap in a kind."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        free = at + 1
        if domain and start < at:
            found.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if len(m[0]) < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def known_ending(address: str) -> bool:
    """Whether a mail address, also one with its dots spelled out, ends like those in general use."""
    ending = re.split(r"[.\])]\s*", address)[-1].lower()
    return ending in MAIL_ENDINGS or (len(ending) == 2 and ending.isalpha())


def known_issuer(digits: str) -> bool:
    """Whether a card issuer gives out numbers with this start and length."""
    start = int(digits[:4])
    return any(first <= start <= last and len(digits) in lengths for first, last, lengths in CARD_ISSUERS)


def _votes(text: str, kind: int, start: int, stop: int, exact: bool) -> int:
    """Votes of the labelers and the span's form, packed into one number."""
    span, before = text[start:stop], text[max(0, start - 40) : start]
    digits = _digits(span)
    if kind == 0:
        valid = SILENT
        listed = YES if known_ending(span) else NO
    elif kind == 1:
        valid, listed = YES if exact or span.count(":") == 7 else NO, NO if span.startswith("0.") else SILENT
    elif kind == 2:
        valid, listed = YES if luhn(digits) else NO, YES if known_issuer(digits) else NO
    else:
        valid, listed = YES if 9 <= len(digits) <= 15 else NO, YES if span.startswith(("+", "(", "0")) else SILENT
    context = YES if CONTEXT.search(before) else NO if AGAINST.search(before) else SILENT
    touched = text[max(0, start - 1) : start].isalnum() or text[stop : stop + 1].isalnum()
    votes = (YES if exact else SILENT, valid, listed, context, NO if touched else SILENT)
    form = (" " in span) + 2 * bool(re.search(r"[().\-:]", span)) + 4 * (len(span) > 16)
    code = kind
    for vote in votes:
        code = code * 3 + vote
    return code * FORMS + form


def find_spans(text: str | None) -> tuple[list, list]:
    """Base spans and further candidates as (kind, start, end, votes); they never overlap."""
    if not text or not re.search(r"[0-9@]|[(\[]at[)\]]", text):
        return [], []
    base = [(*s, _votes(text, *s, True)) for s in base_spans(text)]
    taken = sorted((s[1], s[2]) for s in base)
    more, edge = [], 0
    for start, stop, kind in sorted((*m.span(), k) for k, p in enumerate(LOOSE) for m in p.finditer(text)):
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if start >= edge and not (taken and taken[0][0] < stop):
            more.append((kind, start, stop, _votes(text, kind, start, stop, False)))
            edge = stop
    return sorted(base), sorted(more)


def estimate(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote combination means personal data, by expectation-maximisation."""
    votes = np.stack([codes // FORMS // 3**i % 3 for i in range(VOTERS)], axis=1)
    kinds = codes // FORMS // 3**VOTERS
    yes, no = (votes == YES).sum(axis=1), (votes == NO).sum(axis=1)
    belief = (yes + 0.5) / (yes + no + 1)
    for _ in range(rounds):
        odds = np.zeros(len(codes))
        for kind in np.unique(kinds):
            own = kinds == kind
            real, other = counts[own] * belief[own], counts[own] * (1 - belief[own])
            odds[own] += np.log((real.sum() + 1) / (other.sum() + 1))
        for voter in range(VOTERS):
            # A labeler has one reliability for all kinds; a silent one says nothing.
            for vote in (NO, YES):
                cast = votes[:, voter] == vote
                spoke = votes[:, voter] != SILENT
                real = ((counts * belief)[cast].sum() + 1) / ((counts * belief)[spoke].sum() + 2)
                other = ((counts * (1 - belief))[cast].sum() + 1) / ((counts * (1 - belief))[spoke].sum() + 2)
                odds[cast] += np.log(real / other)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def _features(codes: np.ndarray) -> np.ndarray:
    votes = [codes // FORMS // 3**i % 3 == v for i in range(VOTERS) for v in (NO, YES)]
    kinds = [codes // FORMS // 3**VOTERS == k for k in range(len(KINDS))]
    forms = [codes % FORMS >> b & 1 == 1 for b in range(3)]
    return np.stack([*votes, *kinds, *forms], axis=1).astype(float)


def train_classifier(codes: np.ndarray, counts: np.ndarray, belief: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic weights fitted by Newton steps to the estimated probabilities."""
    x, w = _features(codes), np.zeros(_features(codes[:1]).shape[1])
    share = counts / counts.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (p - belief)) + 1e-4 * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


def accepted_codes(counted: DataFrame) -> list[int]:
    """Vote combinations of ``counted(code, n)`` that the trained classifier takes for real."""
    rows = counted.collect()  # at most 4 kinds x 3^5 votes x 8 forms
    if not rows:
        return []
    codes = np.array([r.code for r in rows])
    counts = np.array([r.n for r in rows], float)
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    w = train_classifier(codes, counts, estimate(codes, counts))
    return codes[1 / (1 + np.exp(-_features(codes) @ w)) >= ACCEPT].tolist()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) of every row of ``docs(doc_id, text)``: arrays of kind, start, stop."""
    kinds = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "stop", "code")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "stop", "code")
        for batch in batches:
            found = [find_spans(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([[dict(zip(names, s)) for s in f[i]] for f in found], kinds) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "base", "more"])

    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base array<{SPAN}>, more array<{SPAN}>")
    found = save(found, "span-candidates")
    codes = found.select(F.explode(F.concat("base", "more")).alias("span")).groupBy("span.code").agg(F.count("*").alias("n"))
    accepted = F.array(*[F.lit(c) for c in accepted_codes(codes)]).cast("array<int>")
    added = F.filter("more", lambda s: F.array_contains(accepted, s["code"]))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))
