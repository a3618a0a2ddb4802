from pettyledger.llm import url_filter


def verdicts(spark, pages, tmp_path):
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(spark, str(tmp_path)).collect()}


def test_longest_rule_decides_and_aliases_inherit(spark, tmp_path):
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "https://WWW.example.com/en/a?x=1#top", ""),
        (2, "https://m.example.com/en/a", ""),
        (3, "http://shop.example.net/es/1", link("https://copy.example.org/1")),
        (4, "https://copy.example.org/1#part", None),
        (5, "https://second.example.org/x", '<META HTTP-EQUIV=refresh content="0; url=http://copy.example.org/1">'),
        (6, "https://third.example.org/x", link("http://a.example.net/fr/7")),
        (7, "https://fourth.example.org/x", link("http://third.example.org/x") + link("http://ok.com/y")),
        (8, None, link("http://a.example.net/fr/7")), (9, "no scheme", ""), (10, "http://example.com", ""),
        (11, "http://notexample.com/en/", ""), (11, "http://notexample.com/en/", ""), (12, "https://alone.org/", "canonical"),
    ]
    found = verdicts(spark, pages, tmp_path)
    assert found == {
        1: ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/a", "example.com/en/", "block"),
        3: ("shop.example.net", "/es/1", "net/es/", "block"),
        4: ("copy.example.org", "/1", None, "block"), 5: ("second.example.org", "/x", None, "block"),
        6: ("third.example.org", "/x", None, "allow"), 7: ("fourth.example.org", "/x", None, "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("example.com", "", None, "allow"),
        11: ("notexample.com", "/en/", "com/", "allow"), 12: ("alone.org", "/", None, "allow"),
    }


def test_relative_aliases(spark, tmp_path):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    link = "<link rel=canonical href='{}'>".format
    pages = [
        (1, "http://a.example.net/old", refresh("/es/home")), (2, "http://b.example.org/x", link("//m.example.com/en/")),
        (3, "http://c.example.net/es2/deep/page?q=1", link("../../fr/./7")), (4, "http://d.example.net", refresh("es/1")),
        (5, "http://e.example.org/x", link("/es/home")), (6, "http://f.example.net/y", link("mailto:es/1")),
        (7, "http://g.example.net/z", '<meta http-equiv=refresh content="5">' + link("#es/")), (8, None, link("/es/home")),
        (9, "http://h.example.org/dir/a", link("b?x=1")), (10, "http://h.example.org/dir/b?x=1", link("http://i.net/es/")),
    ]
    found = {page: verdict for page, (_, _, _, verdict) in verdicts(spark, pages, tmp_path).items()}
    assert {page for page, verdict in found.items() if verdict == "block"} == {1, 2, 3, 4, 9, 10}


def test_empty_table(spark, tmp_path):
    assert verdicts(spark, [], tmp_path) == {}
