"""Operators on documents against brute force, exact round trips and odd rows."""

from __future__ import annotations

import os
import random
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import (
    bm25_search,
    language_id,
    license_scan,
    passage_removal,
    personal_data_spans,
    simhash_dedup,
    source_mix,
    token_files,
    toxicity,
)
from made_up import made_up_text


def tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read(), Tokenizer.from_file(path)


def test_token_files_round_trip(spark, documents, odd_rows, scratch):
    definition, plain = tokenizer()
    rows = odd_rows + [(8, "It's 12, Éa-b <|endoftext|>x. İstanbul Straße's $5.00!? é")]
    token_files.write_token_files(documents(rows), f"{scratch}/t", definition, 2, shard_tokens=500)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    ids = [(i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]
    want = Counter((i, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in ids)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    assert all(a.start + a.n_tokens == b.start for a, b in zip(got, got[1:])) and got[0].start == 0


def test_token_files_of_an_empty_table(spark, documents, scratch):
    token_files.write_token_files(documents([]), f"{scratch}/t", tokenizer()[0], 2)
    assert token_files.read_token_files(spark, f"{scratch}/t").count() == 0


def test_simhash_groups_are_those_of_all_pairs(spark):
    rng = random.Random(1)
    fps = {rng.getrandbits(64) for _ in range(60)}
    for fp in list(fps)[:30]:  # chains of near fingerprints
        for _ in range(4):
            for _ in range(rng.randint(1, 4)):
                fp ^= 1 << rng.randrange(64)
            fps.add(fp)
    fps = sorted(fps)
    root = {f: f for f in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (a ^ b).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    signed = [(f - (1 << 64) if f >> 63 else f,) for f in fps]
    table = spark.createDataFrame(signed, "fp long")
    near = simhash_dedup._screened(table)
    groups = simhash_dedup.connected_components(simhash_dedup._links(near)).collect()
    found = {r.node % (1 << 64): r.component for r in groups}
    for a in fps:
        for b in fps:
            assert (found.get(a, a) == found.get(b, b)) == (root[a] == root[b])


def test_one_document_of_each_group_stays(documents, odd_rows):
    docs = documents(odd_rows)
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 6, 7]  # 1 to 3 have no words
    assert simhash_dedup.keep_one_per_group(documents([])).count() == 0


def test_passages_are_found_and_cut(spark, documents, odd_rows):
    rng = random.Random(2)
    items = [(i, made_up_text(rng, n)) for i, n in enumerate((25, 12, 4))] + [(9, None), (10, "!")]
    table = spark.createDataFrame(items, "item_id long, text string")
    passage = items[0][1].split()
    rows = odd_rows + [
        (20, "x " + " ".join(passage[3:15]).upper() + "! y"),
        (21, items[2][1]),
        (22, " ".join(passage[:9])),
        (23, " ".join([*passage[:5], *passage[:12], *passage[5:10]])),  # a cut joins a new passage
    ]
    found = {r.doc_id: r for r in passage_removal.find_passages(documents(rows), table).collect()}
    assert [tuple(s) for s in found[20].spans] == [(1, 13)] and found[20]["items"] == [0]
    assert found[21]["items"] == [2] and found[22].spans == [] and found[1].n_words == 0
    cut = {r.doc_id: r.text for r in passage_removal.remove_passages(documents(rows), table).collect()}
    assert cut[20] == "x ! y" and 21 not in cut and 23 not in cut
    assert cut[22] == rows[-2][1] and cut[4] == odd_rows[3][1] and cut[1] is None


def test_passages_of_items_without_an_id_are_found_and_cut(spark, documents):
    passage = made_up_text(random.Random(13), 12)
    table = spark.createDataFrame([(None, passage)], "item_id long, text string")
    docs = documents([(1, f"x {passage} y")])
    found = passage_removal.find_passages(docs, table).first()
    assert [tuple(s) for s in found.spans] == [(1, 13)] and found["items"] == []
    assert passage_removal.remove_passages(docs, table).first().text == "x  y"


def test_language_is_told_apart(documents):
    rng = random.Random(3)
    sounds = {"aa": ("ka", "lo", "mi"), "bb": ("sch", "ung", "ei"), "cc": ("eau", "oi", "lle")}

    def text(lang):
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30))

    train = None
    for k, lang in enumerate(sounds):
        part = documents([(k * 1000 + i, text(lang)) for i in range(80)], lang=lang)
        train = part if train is None else train.unionByName(part)
    model = language_id.train_languages(train)
    tests = [(i, text(lang)) for i, lang in enumerate(sounds)] + [(7, None), (8, "12 !?"), (9, "")]
    got = {r.doc_id: r for r in language_id.score_languages(documents(tests), model, ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 7, 8, 9)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_letter_sequences_are_kept(documents, monkeypatch):
    monkeypatch.setattr(language_id, "PART_ROWS", 100_000, raising=False)
    rng = random.Random(10)
    # Random letters, made up for the test: about 250,000 sequences seen twice, besides frequent ones.
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(500)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts + texts)] + [(100 + i, "made up " * 50) for i in range(20)]
    model = language_id.train_languages(documents(rows))
    scored = language_id.score_languages(documents(rows[:40]), model, ["doc_id"]).collect()
    assert np.median([r.entropies[0] for r in scored]) < 1


def test_texts_beyond_the_calibration_sample_are_learned(documents, monkeypatch):
    learned = []
    count = language_id.count_sequences
    monkeypatch.setattr(language_id, "count_sequences", lambda docs: learned.append(docs.count()) or count(docs))
    rng = random.Random(11)
    language_id.train_languages(documents([(i, made_up_text(rng, 10)) for i in range(600)]))
    assert learned == [600]


def test_learned_texts_calibrate_like_new_ones(documents):
    rng = random.Random(12)
    # Random letters, made up for the test: no text tells anything about the sequences of another.
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(40)) for _ in range(30)]
    model = language_id.train_languages(documents(list(enumerate(texts))))
    sequences = language_id.Sequences()
    as_new = model.entropies(texts, sequences, np.zeros(len(texts), np.int64))[:, 0]
    assert model.limit == pytest.approx(as_new.max() + 0.5, abs=0.002)

    others = language_id.train_languages(documents(list(enumerate(texts))[1:]))
    for level, same in zip(others.levels, model.levels):
        level.discounts = same.discounts
    assert as_new[0] == pytest.approx(others.entropies(texts[:1], sequences)[0, 0])
    assert as_new[0] > model.entropies(texts[:1], sequences)[0, 0] + 0.5


def test_only_texts_with_sequences_of_their_own_change_shorter_ones(documents, monkeypatch):
    # Letters made up for the test. Each text but the last has a copy, which keeps its sequences known.
    texts = ["abcd efgh", "abcd efgh", "ijkl mnop", "ijkl mnop", "qrst uvwx"]
    model = language_id.train_languages(documents(list(enumerate(texts))))
    sorted_texts = []
    by_text = language_id._by_text
    monkeypatch.setattr(language_id, "_by_text", lambda text, *rest: sorted_texts.append(set(text.tolist())) or by_text(text, *rest))
    model.entropies(texts, language_id.Sequences(), np.zeros(len(texts), np.int64))
    assert sorted_texts[0] == {0, 1, 2, 3, 4}
    assert sorted_texts[1:] and all(texts == {4} for texts in sorted_texts[1:])


def test_search_equals_scoring_every_document(documents, odd_rows):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, rng.randint(5, 80))) for i in range(100, 400)] + [r for r in odd_rows if r[0] != 6]
    docs = documents(rows)
    queries = documents(rows[:40] + [(1, None)]).selectExpr("doc_id query_id", "text")
    counts = [(i, Counter(passage_removal.words_of(t))) for i, t in rows if i is not None]
    counts = [(i, c) for i, c in counts if c]
    df = Counter(w for _, c in counts for w in c)
    mean = sum(c.total() for _, c in counts) / len(counts)
    got: dict = {}
    for r in bm25_search.search(docs, queries, 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.doc_id, r.score))
    for q, text in rows[:40]:
        scores = []
        for i, c in counts:
            norm = 1.2 * (0.25 + 0.75 * c.total() / mean)
            idf = {w: np.log(1 + (len(counts) - df[w] + 0.5) / (df[w] + 0.5)) for w in set(passage_removal.words_of(text)) & c.keys()}
            scores.append((-round(sum(x * 2.2 * c[w] / (c[w] + norm) for w, x in idf.items()), 4), i))
        best = [(i, s) for s, i in sorted(scores) if s < 0][:5]
        assert [i for _, i, _ in sorted(got[q])] == [i for i, _ in best]
    assert 1 not in got


def test_toxic_words_are_learned_from_positives_alone(spark, documents):
    rng = random.Random(7)
    marks = ("zzbad", "zzworse", "zzworst")  # made up for the test
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        rows.append((i, made_up_text(rng, 40) + (" " + " ".join(rng.sample(marks, 2)) if toxic else "")))
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600) if i % 5], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(rows), labels)
    scores = [model.score(t) for _, t in rows]
    assert all((s >= 0.5) == (i % 6 == 0) for i, s in enumerate(scores))
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.train_toxicity(documents([]), labels.filter("false")).score("a") < 0.5


def test_texts_that_share_common_words_are_all_learned_from(spark, documents):
    rng = random.Random(12)
    hashed = spark.range(5000).selectExpr("concat('w', id) word").selectExpr("word", "xxhash64(word) h")
    common = " ".join(r.word for r in hashed.orderBy("h").limit(3).collect())
    rows = [(i, f"{common} {made_up_text(rng, 40)}" + (" zzbad" if i % 6 == 0 else "")) for i in range(300)]  # made-up mark
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(documents(rows), labels)
    assert all((model.score(t) >= 0.5) == (i % 6 == 0) for i, t in rows)


def test_mix_is_exact_and_repeatable(documents, odd_rows):
    rng = random.Random(8)
    docs = documents(odd_rows[:5], source=None)
    for k, source in enumerate(("a", "b", "c")):
        docs = docs.unionByName(documents([(k * 1000 + i, made_up_text(rng, rng.randint(5, 60))) for i in range(200)], source=source))
    mixes = [source_mix.mix(d, shard_words=3000, block_words=200).collect() for d in (docs, docs.repartition(3))]
    taken = [sorted((r.row.doc_id, r.size, tuple(r.shards)) for r in m) for m in mixes]
    assert taken[0] == taken[1] and len(taken[0]) == 605
    sums, goals = Counter(), {}
    for r in mixes[0]:
        assert len(r.shards) <= 3
        sums[r.row.source] += r.size * len(r.shards)
        goals[r.row.source] = r.target
    assert all(abs(sums[s] - goals[s]) <= 60 for s in ("a", "b", "c"))
    assert source_mix.mixed_documents(documents([])).count() == 0
    split = source_mix.Split([50, 7, 0, 20], 6)
    shards = [split.shard(k) for k in range(6)]
    assert sum(n for _, n in shards).tolist() == [50, 7, 0, 20]
    assert all((a[0] + a[1] == b[0]).all() for a, b in zip(shards, shards[1:]))
    assert source_mix.targets([100, 1, 100]) == pytest.approx([165, 3, 33])


def test_personal_data_spans(documents, odd_rows):
    # addresses and numbers made up for the test
    text = "mail a.b@x.example.com or +1 (555) 010-0199, 10.0.0.256 and 10.0.0.25 card 4111 1111 1111 1111."
    found = {r.doc_id: r for r in personal_data_spans.find_personal_data(documents([*odd_rows, (30, text)])).collect()}
    spans = [(s.kind, text[s.start : s.stop]) for s in found[30].base]
    assert spans == [(0, "a.b@x.example.com"), (1, "10.0.0.25"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-0199")]
    assert found[1].base == [] and set(found[30].base) <= set(found[30].spans)


def test_known_endings_and_issuers():
    # addresses and numbers made up for the test
    known, unknown = ("a@b.com", "a@b.co.jp", "a [at] b [dot] org", "a@b.INFO"), ("a@b.txt", "a@b.c3", "a@b.local")
    assert all(map(personal_data_spans.known_ending, known)) and not any(map(personal_data_spans.known_ending, unknown))
    known, unknown = ("4" + "0" * 15, "34" + "0" * 13, "2720" + "0" * 12), ("4" + "0" * 13, "34" + "0" * 14, "2721" + "0" * 12, "9" * 16)
    assert all(map(personal_data_spans.known_issuer, known)) and not any(map(personal_data_spans.known_issuer, unknown))


def test_license_notices(documents, odd_rows):
    rows = odd_rows + [
        (40, "a b\nReleased under the MIT License."),
        (41, "x\nThis work is licensed under the GNU General Public License, version 3.\ny"),
        (42, "Licensed under the Apache License; see CC-BY-NC and cc by nc"),
        (43, "released under the BSD license"),
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(documents(rows)).collect()}
    assert [tuple(p) for p in got[40].places] == [(3, "mit")] and got[40].found == ["mit"]
    assert got[41].places == [] and got[41].found == ["gpl-3"] and got[41].score == 1
    assert len(got[42].places) == 2 and got[43].found == [] and got[1].n_words == 0
    assert license_scan.scan_licenses(documents([])).count() == 0


def test_wrapped_license_notices(documents):
    rng = random.Random(9)
    rows, labels = [], []
    for i, (label, notice) in enumerate(license_scan.NOTICES):
        before, after = made_up_text(rng, 37 * i), made_up_text(rng, 300)
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(f"Copyright holders. {notice}.", 72))
        rows.append((i, f"{before}\n{wrapped}\n{after}"))
        labels.append(label)
    scattered = f" {made_up_text(rng, 10)}\n".join("released under the mit license".split())
    got = {r.doc_id: r for r in license_scan.scan_licenses(documents([*rows, (99, scattered)])).collect()}
    assert all(label in got[i].found and got[i].score == 1 for i, label in enumerate(labels))
    assert got[99].found == []


def test_ids_of_letters_that_end_in_marks(spark, documents, scratch):
    definition, plain = tokenizer()
    rng = random.Random(14)
    letters = "İक़ਲ਼ééΣaß漢9"
    rows = [(i, "".join(rng.choices(letters + " .,!?%", k=12))) for i in range(500)] + [(500, "İ."), (501, "क़!")]
    token_files.write_token_files(documents(rows), f"{scratch}/t", definition, 2)
    got = {r.doc_id: r.ids_crc32 for r in token_files.read_token_files(spark, f"{scratch}/t").collect()}
    ids = {i: plain.encode(t, add_special_tokens=False).ids + [2] for i, t in rows}
    assert got == {i: zlib.crc32(np.array(t, "<u4").tobytes()) for i, t in ids.items()}


def test_stored_tokens_are_counted_and_found(spark, documents, odd_rows, scratch):
    definition, plain = tokenizer()
    token_files.write_token_files(documents(odd_rows), f"{scratch}/t", definition, 2, shard_tokens=500)
    ids = [(i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in odd_rows]
    tokens = [2, ids[3][1][0], ids[7][1][5], 48_999]
    want = Counter((i, t, k) for i, own in ids for k, t in enumerate(own) if t in tokens)
    assert Counter(map(tuple, token_files.token_occurrences(spark, f"{scratch}/t", tokens).collect())) == want
    counts = {r.token: r.n for r in token_files.token_counts(spark, f"{scratch}/t", tokens).collect()}
    assert counts == {t: sum(n for (_, x, _), n in want.items() if x == t) for t in tokens}


def test_one_block_of_phrases_and_many_cut_the_same(spark, documents, monkeypatch):
    rng = random.Random(15)
    items = [(i, made_up_text(rng, 14)) for i in range(40)]
    words = [t.split() for _, t in items]
    rows = [(i, " ".join([*a[:4], *b[:12], *a[4:12], *b[12:], "end"])) for i, (a, b) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    docs = documents(rows).withColumnRenamed("score", "crawl-date")
    results = []
    for size in (passage_removal.BLOCK_BYTES, 200):
        monkeypatch.setattr(passage_removal, "BLOCK_BYTES", size)
        cut = passage_removal.remove_passages(docs, table)
        found = passage_removal.find_passages(docs, table)
        results.append((sorted(map(tuple, cut.collect())), sorted(found.collect())))
        assert cut.columns == docs.columns
    assert results[0] == results[1]
    assert all("end" in r[1] and len(r[1].split()) < 6 for r in results[0][0])  # the cut joins a's passage, which goes too
    assert len(passage_removal.StoredPhrases(table, 10).files) > 5
    assert passage_removal.remove_passages(docs, table.limit(0)).count() == len(rows)


def test_doubtful_spans_need_evidence(documents):
    # numbers made up for the test; those after "order" fail the checksum of cards
    rng = random.Random(16)
    rows = []
    for i in range(300):
        phone, card = f"{rng.randint(200, 999)}-010-{rng.randint(1000, 9999)}", f"{rng.randint(10**14, 10**15 - 1)}"
        wrong = next(d for d in "0123456789" if not personal_data_spans.luhn("9" + card[1:] + d))
        rows.append((i, f"{made_up_text(rng, 5)} call +1 {phone} or phone 0{phone} now"))
        rows.append((1000 + i, f"{made_up_text(rng, 5)} order 9{card[1:]}{wrong} is late"))
    found = {r.doc_id: r for r in personal_data_spans.find_personal_data(documents(rows)).collect()}
    texts = dict(rows)
    for i in range(300):
        added = [texts[i][s.start : s.stop] for s in found[i].spans if s not in found[i].base]
        assert len(found[i].base) == 1 and len(added) == 1 and added[0].startswith("0")
        assert found[1000 + i].spans == []
