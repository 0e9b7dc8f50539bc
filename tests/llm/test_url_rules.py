"""Rules decide first; blocks reach aliases unless one of them is explicitly allowed."""

from __future__ import annotations

from tessera.llm.url_rules import judge_pages


def test_blocks_reach_aliases(spark):
    canonical = '<html><link href="{}" rel="canonical"></html>'
    refresh = '<META http-equiv="refresh" content="0; url={}">'
    pages = [
        (1, "https://a.example.org/es/1", None),  # blocked by a rule
        (2, "http://mirror.test/x?utm_source=a", canonical.format("https://a.example.org/es/1/")),
        (3, "http://www.mirror.test/x/", ""),  # another form of page 2's address
        (4, "http://hop.test/", refresh.format("//mirror.test/x")),
        (5, "http://b.com/de/1", None),  # blocked, but its alias is allowed
        (6, "http://c.com/fr/1", canonical.format("http://b.com/de/1")),
        (7, "http://free.test/", canonical.format("http://b.com/de/1")),
        (8, None, None),
        (9, "no scheme", "<link rel=canonical>"),
        (9, "no scheme", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted((r.page_id, r.verdict, r.rule) for r in judge_pages(table).collect())
    assert [v for _, v, _ in got] == ["block"] * 5 + ["allow"] * 5
    assert got[0][2] == "example.org/es/" and got[1][2] is None
    assert judge_pages(table.limit(0)).count() == 0
