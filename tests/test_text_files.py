"""The index job over real text files: golden output, edge cases of names, lines and sinks."""

from __future__ import annotations

import gzip
import os

import pytest

from tessera.operators import index as ix
from tessera.plans import indexing
from tessera.index_job import index_of_files, run
from tessera.sources.text_files import read_text_files


def _write(folder: str, name: str, data: bytes) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _read_all(folder: str) -> list[str]:
    out = []
    for root, _, files in sorted(os.walk(folder)):
        for f in sorted(files):
            if f.startswith("part-"):
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    out.extend(fh.read().splitlines(keepends=True))
    return out


def test_golden_index_file(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "d1.txt", b"The cat sat\nthe CAT.\n")
    _write(src, "d2.txt", b"the dog\tsat  sat\n")
    _write(src, "d10.txt", b"Dog the\n")
    _write(src, "empty.txt", b"")
    out = os.path.join(scratch, "out")
    run(spark, src, out, 1)
    assert _read_all(out) == [
        "cat\t: 1 : (d1.txt, 1)\n",
        "cat.\t: 1 : (d1.txt, 1)\n",
        "dog\t: 2 : (d10.txt, 1) (d2.txt, 1)\n",
        "sat\t: 2 : (d1.txt, 1) (d2.txt, 2)\n",
        "the\t: 3 : (d1.txt, 2) (d10.txt, 1) (d2.txt, 1)\n",
    ]
    with pytest.raises(Exception):
        run(spark, src, out, 1)


def test_line_ends_hidden_files_gzip_and_bad_bytes(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a.txt", b"x\r\ny\rz\n\nw")
    _write(src, "_h", b"hidden")
    _write(src, ".h", b"hidden")
    _write(src, "g.txt.gz", gzip.compress(b"zipped words\n"))
    _write(src, "bad.txt", b"a\xffb\n")
    rows = read_text_files(spark, src).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc, []).append(r.line)
    assert sorted(by_doc) == ["a.txt", "bad.txt", "g.txt.gz"]
    assert sorted(by_doc["a.txt"]) == sorted(["x", "y", "z", "", "w"])
    assert by_doc["bad.txt"] == ["a�b"]


def test_names_are_kept_and_same_names_merge(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "a b+c%.txt", b"q\n")
    _write(src, "x/n.txt", b"a\n")
    _write(src, "y/n.txt", b"a a\n")
    names = {r.doc for r in read_text_files(spark, os.path.join(src, "a b+c%.txt")).collect()}
    assert names == {"a b+c%.txt"}
    idx = {r.word: r.line for r in index_of_files(spark, os.path.join(src, "*/n.txt")).collect()}
    assert idx == {"a": "a\t: 1 : (n.txt, 3)"}


def test_only_an_empty_file_gives_no_rows(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "empty.txt", b"")
    assert index_of_files(spark, src).count() == 0


def test_sharded_output_each_shard_sorted(spark, scratch):
    src = os.path.join(scratch, "in")
    _write(src, "d.txt", " ".join(["a", "the", "dog", "international", "polygenelubricants", "\U0001f600", "zz", "～"]).encode())
    out = os.path.join(scratch, "out")
    run(spark, src, out, 3)
    shards = sorted(d for d in os.listdir(out) if d.startswith("shard="))
    words = {s: [line.split("\t")[0] for line in _read_all(os.path.join(out, s))] for s in shards}
    assert "a" in words["shard=1"] and "\U0001f600" in words["shard=1"]
    for ws in words.values():
        assert ws == sorted(ws, key=lambda w: w.encode("utf-16-be"))
    assert sorted(w for ws in words.values() for w in ws) == sorted(
        ["a", "the", "dog", "international", "polygenelubricants", "\U0001f600", "zz", "～"]
    )
    assert "the" in words["shard=0"] and "dog" in words["shard=2"]


def test_index_keeps_a_leading_byte_order_mark_and_spans_partitions(spark, scratch):
    mark = "\ufeff"
    built = spark.createDataFrame([(mark + "a", 1, f"{mark}a\t: 1 : (d.txt, 1)")], "word string, df long, line string")
    kept = indexing.export_index(built, os.path.join(scratch, "text"), 1).collect()
    assert [tuple(r) for r in kept] == [(mark + "a", 1, f"{mark}a\t: 1 : (d.txt, 1)")]


def test_places_of_a_word_that_fills_several_partitions(spark):
    docs = [f"d{i:03}" for i in range(200)]
    rows = [("a", "d000", 1)] + [("b", d, 2) for d in docs] + [("c", "d000", 1), ("c", "d001", 1)]
    got = ix.sorted_postings(spark.createDataFrame(rows, "word string, doc string, tf long"))
    places = sorted((r.word_rank, r.pos, r.word, r.doc) for r in got.collect())
    want = [(1, 1, "a", "d000")] + [(2, i + 1, "b", d) for i, d in enumerate(docs)]
    assert places == want + [(3, 1, "c", "d000"), (3, 2, "c", "d001")]
    assert ix.sorted_postings(spark.createDataFrame([], "word string, doc string, tf long")).collect() == []
