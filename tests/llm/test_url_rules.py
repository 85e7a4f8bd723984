"""Rules by host and path, and verdicts carried over redirects and canonical links."""

from marketdq.llm import url_rules


def judge(spark, pages, rules):
    frame = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, rule string")
    out = url_rules.judge_pages(frame, url_rules.rule_table(spark, rules)).collect()
    assert len(out) == len(pages)
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(out, key=lambda r: r.page_id)]


def test_longest_rule_of_host_and_subdomains(spark):
    pages = [("http://A.Example.COM/en/1?q#f", ""), ("http://www.example.com/en/", None), ("http://x.com", ""),
             ("s://badexample.com/en/", ""), ("http://net/es/?/fr/", ""), ("no address", ""), (None, None),
             ("http://a.net/ES/", ""), ("http://user:1/x://b.net/fr/", ""), ("http://example.com/de/", "")]
    assert judge(spark, pages, url_rules.DEFAULT_RULES) == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x.com", "", None, "allow"), ("badexample.com", "/en/", "com/", "allow"), ("net", "/es/", "net/es/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.net", "/ES/", None, "allow"),
        ("user:1", "/x://b.net/fr/", None, "allow"), ("example.com", "/de/", "com/", "allow")]


def test_aliases_share_a_block_and_an_allow_outranks_it(spark):
    link = '<html><LINK href="%s" class=a rel="canonical"></html>'
    refresh = '<meta http-equiv="refresh" content="0; url=%s">'
    rules = [("bad.org", "/", "block"), ("good.org", "/", "allow")]
    pages = [("http://a.org/1", link % "http://b.org/1"), ("http://b.org/1", refresh % "https://bad.org/x"),
             ("http://www.a.org/1/?utm_source=feed#top", None), ("http://c.org/1", link % "/relative"),
             ("http://d.org/1", link % "http://bad.org/2"), ("http://good.org/2", link % "http://d.org/1"),
             ("http://bad.org/2", "")] + [("http://a.org/1", None)] * 30
    verdicts = [v for *_, v in judge(spark, pages, rules)]
    assert verdicts == ["block", "block", "block", "allow", "allow", "allow", "block"] + ["block"] * 30


def test_relative_targets_belong_to_the_page(spark):
    link = '<link rel="canonical" href="%s">'
    pages = [("http://a.net/x", link % "/fr/1"), ("http://a.net/fr/", link % "y"), ("http://b.net/fr2/z", link % "../fr/1"),
             ("http://c.org/x", link % "//a.net/es/"), ("http://d.net/", link % "es/1"), ("http://e.net/x", link % "mailto:a@b.net/fr/"),
             ("http://f.net/x", link % "#top"), ("http://g.net", link % "fr/")]
    verdicts = [v for *_, v in judge(spark, pages, url_rules.DEFAULT_RULES)]
    assert verdicts == ["block", "block", "allow", "block", "block", "allow", "allow", "block"]


def test_host_of_very_many_labels(spark):
    host = "a." * 40_000 + "example.com"
    assert judge(spark, [(f"http://{host}/en/", "")], url_rules.DEFAULT_RULES) == [(host, "/en/", "example.com/en/", "block")]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_rules.judge_pages(pages, url_rules.rule_table(spark, url_rules.DEFAULT_RULES)).count() == 0
