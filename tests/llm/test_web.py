"""WARC round trips and URL verdicts on small invented pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

from nerforge.llm.url_filters import judge_urls, page_links, url_host, url_path
from nerforge.llm.warc import archive_folder, read_records, write_archives


def test_archives_round_trip(spark):
    pages = [(1, "http://a.b/1", "<p>é</p>"), (2, "http://a.b/2\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "x" * 3_000_000),
             (5, "u", "x" * 3_000_000), (None, "n", "<p>é</p>"), (6, "u", "\r\n\r\nbody")]
    folder = archive_folder(spark)
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    got = read_records(index, folder).collect()
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    plain = sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in got)
    expected = [(1, "response", None), (2, "revisit", 1), (3, "response", None), (4, "revisit", 3), (5, "response", None), (5, "revisit", 5),
                (None, "revisit", 1), (6, "response", None)]
    assert plain == sorted((str(i), len((html or "").encode()), digest(html), kind, to) for (_, _, html), (i, kind, to) in zip(pages, expected, strict=True))
    assert {bytes(r["payload"]).decode() for r in got if r["record_type"] == "response"} == {h or "" for _, _, h in pages}
    with gzip.open(f"{folder.removeprefix('file:')}/{got[0]['archive']}") as archive:
        assert archive.read().startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_selected_records_are_read_alone(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    folder = archive_folder(spark)
    index = write_archives(pages, folder)
    some = read_records(index.filter("page_id % 7 = 0"), folder, gap=0, most=600)
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in some.collect()} == {i: f"page {i}" for i in range(0, 50, 7)}
    assert read_records(write_archives(pages.limit(0), archive_folder(spark)), folder).count() == 0


def test_host_and_path(spark):
    urls = ["http://A.Com/x/Y?q#f", "a://b?c://d/e", "//no", None, "x://HOST#f", "x:///p\nq", "http://É.com"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(url_host("url"), url_path("url")).collect()
    assert [tuple(r) for r in got] == [("a.com", "/x/Y"), ("b", ""), ("", ""), ("", ""), ("host", ""), ("", "/p\nq"), ("É.com", "")]


def test_blocks_follow_aliases_and_allows_win(spark):
    link = '<head><link rel="canonical" href="{}"></head>'
    pages = [(1, "http://good.org/a", link.format("http://bad.net/x/1")), (2, "http://mirror.org/a", link.format("http://good.org/a")),
             (3, "http://ok.org/ok/1", link.format("http://bad.net/x/2")), (4, "http://other.org/", link.format("http://ok.org/ok/1")),
             (5, "http://bad.net/x/3", None), (6, "http://sub.bad.net/x/", ""), (7, "http://notbad.net/x/", ""), (8, None, link.format("http://bad.net/x/1")),
             (9, "http://bad.net/x/fine/1", ""), (5, "http://bad.net/x/3", None), (10, "http://redirects.org/", '<meta http-equiv="refresh" content="0; url=http://bad.net/x/9">')]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'clash' AS host")
    rules = spark.createDataFrame([("bad.net", "/x/", "block"), ("bad.net", "/x/fine/", "allow"), ("ok.org", "/ok/", "allow")], "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, page_links(pages), rules).collect()}
    assert got == {1: (None, "block"), 2: (None, "block"), 3: ("ok.org/ok/", "allow"), 4: (None, "allow"), 5: ("bad.net/x/", "block"),
                   6: ("bad.net/x/", "block"), 7: (None, "allow"), 8: (None, "allow"), 9: ("bad.net/x/fine/", "allow"), 10: (None, "block")}
    assert judge_urls(pages.limit(0), page_links(pages.limit(0)), rules).count() == 0


def test_rules_match_a_search_through_all(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("w.a.com", "/en/", "allow"), ("a.com", "/en/x", "allow"), ("net", "/es", "block"), ("a.net", "", "block")]
    hosts = ["com", "a.com", "w.a.com", "ba.com", "v.w.a.com", "net", "a.net", "com.org", "", "A.COM", ".com", "a.com."]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en", "/en/", "/en/x/y", "/EN/", "/es/1", "/esp", "?/en/")] + ["a.com/en/"]
    expected = {}
    for url in urls:
        address = re.match("[^?]*", url.partition("://")[2])[0]
        host, slash, path = address.partition("/")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        expected[url] = max(fits)[1:] if fits else (None, None)
    table = spark.createDataFrame([(u, None) for u in urls], "url string, html string")
    got = judge_urls(table, page_links(table).limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    assert {r["url"]: (r["rule"], r["verdict"] if r["rule"] else None) for r in got} == expected


def test_links_of_any_form_are_found(spark):
    html = """<link rel="canonical" href="{}"><link rel=canonical href=//second.org/b><meta http-equiv="refresh" content="0; url='{}'">"""
    cases = [("/en/page", "http://a.org/en/page"), ("next?x=1", "http://a.org/d/next?x=1"), ("../up/./z", "http://a.org/up/z"), ("..", "http://a.org/"),
             ("../../../top", "http://a.org/top"), ("?q=2", "http://a.org/d/e?q=2"), ("https://b.org/c", "https://b.org/c")]
    for name, expected in cases:
        pages = spark.createDataFrame([("http://a.org/d/e?f", html.format(name, "/moved")), ("http://c.org/", f'<base href="http://a.org/d/">{html.format(name, "mailto:x")}')],
                                      "url string, html string")
        found = {(r["url"], r["alias"]) for r in page_links(pages).collect()}
        assert {("http://a.org/d/e?f", u) for u in (expected, "http://second.org/b", "http://a.org/moved")} <= found
        assert ("http://c.org/", "http://second.org/b") in found and not any("mailto" in alias for _, alias in found)
        assert name.startswith("?") or ("http://c.org/", expected) in found
