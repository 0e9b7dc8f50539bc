"""Tokens, index words, UTF-16 order, the shard hash and the index line format."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.text import index_line, index_word, java_string_hash_shard, tokens, utf16_key


def test_tokens_split_on_the_five_delimiters_only(spark):
    df = spark.createDataFrame([(" A\tb\fc  d\x0be f\xa0g, \r",), ("",), ("   ",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got[0] == ["A", "b", "c", "d\x0be", "f\xa0g,"]
    assert got[1] == [] and got[2] == [] and got[3] is None


def test_index_word_is_unicode_lower_case_with_final_sigma(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("İ",), ("ÉCOLE",), ("ΟΔΟΣ.",), ("ＡＢ",), ("ﬁnal",), ("\U0001f680SHIP",)], "t string")
    got = [r[0] for r in df.select(index_word("t")).collect()]
    assert got == ["οδος", "i̇", "école", "οδος.", "ａｂ", "ﬁnal", "\U0001f680ship"]


def test_lower_casing_a_line_equals_lower_casing_its_tokens(spark):
    line = "ΟΔΟΣ ΑΣ.Β İZMIR ΣΑ Σ x\x0bΣ ΑΣ\tΒ"
    df = spark.createDataFrame([(line,)], "t string")
    by_line = df.select(tokens(index_word("t"))).first()[0]
    by_token = df.select(F.transform(tokens("t"), lambda x: index_word(x))).first()[0]
    assert by_line == by_token


def test_utf16_order_puts_astral_before_high_bmp(spark):
    names = ["～", "\U0001f600", "d10", "d2", "Z"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.orderBy(utf16_key("n")).collect()]
    assert got == ["Z", "d10", "d2", "\U0001f600", "～"]


def test_shard_hash_matches_java_string_hash(spark):
    cases = {"a": 1, "the": 0, "dog": 2, "international": 0, "polygenelubricants": 0, "\U0001f600": 1}
    df = spark.createDataFrame([(w,) for w in cases], "w string")
    got = {r[0]: r[1] for r in df.select("w", java_string_hash_shard("w", 3)).collect()}
    assert got == cases


def test_index_line_format(spark):
    df = spark.createDataFrame(
        [("the", 3, [("d1.txt", 2), ("d10.txt", 1), ("d2.txt", 1)])],
        "word string, df long, postings array<struct<doc:string,tf:long>>",
    )
    assert df.select(index_line("word", "df", "postings")).first()[0] == "the\t: 3 : (d1.txt, 2) (d10.txt, 1) (d2.txt, 1)"
