"""Near-duplicate documents by 64-bit SimHash, linked at 3 or fewer differing bits.

Links are found by hashing balls around the fingerprints, never by comparing pairs:

1. Screening. Two fingerprints within 3 bits agree in one 32-bit half up to 1 bit. Every half
   is emitted with the variants within that one bit; fingerprints that share no variant with
   another fingerprint have no link and leave here.
2. Meeting in the middle. Two linked fingerprints that differ in an odd number of bits have
   different parity, so only those of even parity need variants two bits away, and of any
   three bits two lie in the same half. A variant that is itself a fingerprint, or that a
   fingerprint of odd parity reaches, is within 3 bits of all its other visitors in total, so
   linking each visitor to that one hub gives exactly the components of the full link graph.
   A variant has at most 1,057 visitors, whatever the size of a group of copies.
3. Connected components over the hubs' links.

Defined cases: texts without words have fingerprint zero and are linked like any other; a null
text counts as empty; a null id is never the smallest id of a component unless all are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import connected_components, save

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK = 1 << 16


def simhash(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of the text's word shingles; a bit is set if over half have it."""
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()  # bytes: lower-cases A-Z, splits at ASCII blanks
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - width + 1)
    pairs = zip(starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], HASH_SEED) for a, b in pairs), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, BLOCK):
        octets = hashes[i : i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, content, fp): the SimHash of each text as a signed long, and a plain text hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((simhash(t.as_py(), width) for t in batch.column(2)), np.uint64, batch.num_rows)
            columns = [batch.column(0), batch.column(1), pa.array(fps.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "fp"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("content"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, content long, fp long")


def _masks(bits: list[tuple[int, ...]]) -> Column:
    values = [sum(1 << b for b in group) for group in bits]
    return F.array(*[F.lit(v - (1 << 64) if v >> 63 else v) for v in values])


def _is_even(value: Column) -> Column:
    return F.bit_count(value) % 2 == 0


def _screened(fps: DataFrame) -> DataFrame:
    """Fingerprints that agree with another one in a half up to one bit."""
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    flips = _masks([(i,) for i in range(32)])

    def ball(half: Column, side: int) -> Column:
        near = F.concat(F.array(half), F.transform(flips, lambda m: half.bitwiseXOR(m)))
        return F.transform(F.when(_is_even(half), near).otherwise(F.array(half)), lambda v: v + (side << 32))

    variants = fps.select("fp", F.explode(F.concat(ball(low, 0), ball(high, 1))).alias("variant"))
    shared = variants.groupBy("variant").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).filter("a < b")
    return variants.join(save(shared.select("variant"), "shared"), "variant", "left_semi").select("fp").distinct()


def _links(fps: DataFrame) -> DataFrame:
    """Links (u, v) whose components are those of all pairs within 3 bits."""
    singles = [(i,) for i in range(64)]
    doubles = [*combinations(range(32), 2), *combinations(range(32, 64), 2)]
    even = _is_even(F.col("fp"))
    masks = F.when(even, _masks([(), *singles, *doubles])).otherwise(_masks(singles))
    visits = fps.select("fp", F.explode(masks).alias("mask")).select(
        "fp",
        F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"),
        (F.bit_count("mask") < 2).alias("near"),
    )
    # Visitors from two bits away may be 4 bits apart, so they meet only at a nearer one.
    hub = F.min(F.when(F.col("near"), F.col("fp"))).over(Window.partitionBy("variant"))
    return visits.select(F.col("fp").alias("u"), hub.alias("v")).filter("u <> v").distinct()


def duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, content, fp, component_id): the smallest document id reachable over links."""
    marked = save(fingerprints(docs, width), "fingerprints")
    fps = save(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    near = save(_screened(fps.select("fp")), "near-fingerprints")
    groups = connected_components(_links(near)).withColumnsRenamed({"node": "fp", "component": "root"})
    rooted = save(fps.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "rooted")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = save(rooted.join(firsts, "root").select("fp", "component_id"), "components")
    return marked.join(named, "fp").select("doc_id", "content", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest id stays.

    Rows that share that id are told apart by their text; exact repeats of one row are one row.
    """
    groups = duplicate_groups(docs, width)
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "content")
    sizes = groups.groupBy("component_id", "doc_id", "content").agg(F.count("*").alias("copies"))
    kept = sizes.groupBy("component_id").agg(F.min(F.struct(*[order.alias("first"), "copies"])).alias("one"))
    chosen = save(
        kept.select(
            F.col("one.first.doc_id").alias("kept_id"),
            F.col("one.first.content").alias("kept_content"),
            F.col("one.copies").alias("copies"),
        ),
        "kept-documents",
    )
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("content"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("content") == F.col("kept_content"))

    def found(part: DataFrame) -> DataFrame:
        return rows.join(part, same, "left_semi")

    once = found(chosen.filter("copies = 1")).select("row.*")
    repeated = found(chosen.filter("copies > 1")).groupBy("row.doc_id", "content").agg(F.first("row").alias("row"))
    return once.unionByName(repeated.select("row.*"))
