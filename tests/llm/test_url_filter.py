"""URL rules, and verdicts that spread over links between hosts."""

from podium.llm.url_filter import LINKED_HOST, flows, host_links, rule_table, url_verdicts

RULES = [("allow", "com", "/"), ("block", "shop.com", "/en/"), ("allow", "www.shop.com", "/en/"), ("block", "net", "/es/")]


def page(page_id, url, *links):
    return page_id, url, "".join(f'<a class=x href="{link}">x</a>' for link in links), "clash"


def verdicts(spark, pages, rules=RULES):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, verdict string")
    out = url_verdicts(rows, rule_table(spark, rules))
    assert out.columns == ["page_id", "host", "path", "rule", "verdict"]
    return sorted(tuple(row)[1:] if row.page_id is None else tuple(row) for row in out.collect())


def test_longest_rule_wins(spark):
    pages = [page(1, "http://Shop.COM/en/a?b=/c"), page(2, "https://www.shop.com/en/#x"), page(3, "//shop.com/en/"),
             page(4, "http://m.shop.com/En/"), page(5, "http://a.b.net/es/1"), page(6, "http://a.net?/es/"), page(7, None),
             page(8, "x://workshop.com/en/"), page(9, "http://com"), page(10, "a://b://net/es/"), page(2, "https://www.shop.com/en/#x")]
    assert verdicts(spark, pages) == [
        (1, "shop.com", "/en/a", "shop.com/en/", "block"), (2, "www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        (2, "www.shop.com", "/en/", "www.shop.com/en/", "allow"), (3, "", "", None, "allow"),
        (4, "m.shop.com", "/En/", "com/", "allow"), (5, "a.b.net", "/es/1", "net/es/", "block"), (6, "a.net", "", None, "allow"),
        (7, "", "", None, "allow"), (8, "workshop.com", "/en/", "com/", "allow"), (9, "com", "", None, "allow"),
        (10, "b:", "//net/es/", None, "allow")]


def test_distrust_flows_back_and_trust_flows_on(spark):
    # Made-up hosts: farm.org links to a blocked page, friend.org to the farm. good.org does so too, but a trusted page links to it.
    pages = [page(1, "http://spam.net/es/"), page(2, "http://farm.org/1", "http://spam.net/es/", "/own"),
             page(3, "http://friend.org/", "HTTPS://FARM.org/1"), page(4, "http://good.org/", "//spam.net/x"),
             page(5, "http://known.com/", "http://good.org", "http://good.org/2"), page(6, "http://alone.org/"),
             page(7, "http://spam.net/en/")]
    assert {row[0]: row[4] for row in verdicts(spark, pages)} == {
        1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}


def test_hosts_that_are_only_linked_to_count(spark):
    rules = [("block", "bad.example", "/")]
    assert verdicts(spark, [page(1, "http://a.org/", "http://x.bad.example/?q"), page(2, "http://b.org/")], rules) == [
        (1, "a.org", "/", None, "block"), (2, "b.org", "/", None, "allow")]


def test_links_between_hosts(spark):
    html = """<a href='http://B.org:80/x'><a HREF = //c.org?x><a href="mailto:x@d.org"><a href="/e"><a data-x=1 href=http://a.org>
              <a href="http://c.org/2">"""
    pages = spark.createDataFrame([(1, "http://a.org/", html), (2, "http://a.org/2", html), (3, None, html), (4, "http://z.org", None)],
                                  "page_id long, url string, html string")
    assert sorted(map(tuple, host_links(pages).collect())) == [("a.org", "b.org:80", 2), ("a.org", "c.org", 2)]
    assert LINKED_HOST


def test_flows_match_a_plain_loop(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 5), ("d", "a", 1), ("c", "d", 1)]
    seeds = [("a", "trust", 1), ("d", "trust", 3), ("c", "distrust", 2)]
    out = flows(spark.createDataFrame(seeds, "host string, kind string, pages long"),
                spark.createDataFrame(links, "source string, target string, pages long"), follow=0.5, rounds=8)
    expected = {}
    for kind, edges in (("trust", links), ("distrust", [(b, a, n) for a, b, n in links])):
        mass = {host: 0.5 * n / sum(x[2] for x in seeds if x[1] == kind) for host, k, n in seeds if k == kind}
        for _ in range(8):
            passed = {}
            for a, b, n in edges:
                passed[b] = passed.get(b, 0) + 0.5 * mass.get(a, 0) * n / sum(x[2] for x in edges if x[0] == a)
            mass = passed
            for host, m in mass.items():
                expected[host, kind] = expected.get((host, kind), 0) + m
    for row in out.collect():
        assert abs(row.trust / 1e15 - expected.get((row.host, "trust"), 0)) < 1e-9
        assert abs(row.distrust / 1e15 - expected.get((row.host, "distrust"), 0)) < 1e-9
    assert {row.host for row in out.collect()} == set("abcd")


def test_empty_tables(spark):
    assert verdicts(spark, []) == []
    assert verdicts(spark, [page(None, "http://a.b/c")]) == [("a.b", "/c", None, "allow")]
