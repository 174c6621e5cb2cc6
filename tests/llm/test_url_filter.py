from flowtide.llm.url_filter import Rule, judge_urls

URLS = {
    1: ("https://Blog.EXAMPLE.com/en/1?x=/fr/", "blog.example.com", "/en/1", "example.com/en/", "block"),
    2: ("http://www.example.com/en/2#top", "www.example.com", "/en/2", "www.example.com/en/", "allow"),
    3: ("http://a.net/fr/", "a.net", "/fr/", "net/fr/", "block"),
    4: ("http://x.com", "x.com", "", None, None),
    5: ("http://notcom/", "notcom", "/", None, None),
    6: ("a://b://c/d", "b:", "//c/d", None, None),
    7: (None, "", "", None, None),
    8: ("no scheme", "", "", None, None),
    9: ("://?q", "", "", None, None),
}


def test_parts_rules_and_guesses(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in URLS.items()], "page_id long, url string, host string")
    more = spark.createDataFrame([(100 + i, f"http://h{i}.{'com/de/' if i % 2 else 'net/es/'}{i}", "x") for i in range(60)], pages.schema)
    rows = {r.page_id: r for r in judge_urls(pages.unionByName(more)).collect()}
    assert len(rows) == len(URLS) + 60
    for i, (_, host, path, rule, verdict) in URLS.items():
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == verdict if verdict else rows[i].verdict in ("allow", "block")


def test_learns_from_a_labelled_table(spark):
    labelled = [(f"http://shop{i}.test/casino/{i}", 1) for i in range(40)] + [(f"http://news{i}.test/story/{i}", 0) for i in range(40)]
    pages = spark.createDataFrame([(1, "http://other.test/casino/new"), (2, "http://other.test/story/new")], "page_id long, url string")
    table = spark.createDataFrame([*labelled, (None, None)], "url string, blocked int")
    assert {r.page_id: r.verdict for r in judge_urls(pages, (Rule("allow", "x"),), table).collect()} == {1: "block", 2: "allow"}


def test_nothing_to_learn_from_allows(spark):
    pages = spark.createDataFrame([(1, "http://other.test/")], "page_id long, url string")
    row = judge_urls(pages).first()
    assert (row.verdict, row.block_chance) == ("allow", None) and judge_urls(pages.where("false")).count() == 0
