"""Url parts, rules, and templates that labelled pages show to be bad."""

from pyspark.sql import functions as F

from cardrecon.llm.urls import judge_urls

RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/")]


def test_rules_and_parts(spark):
    urls = ["http://WWW.Shop.com/en/1?x#y", "https://a.shop.com/en/2", "http://shop.com/de/3", "http://myshop.com/en/4", "http://com", "x://é.org#/a", None, "no scheme", "a://b://c/d", "http://net.com/\n?"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1)).withColumn("template", F.lit(1))
    labels = spark.createDataFrame([], "page_id long, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, labels).collect()}
    assert got == {
        0: ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"), 1: ("a.shop.com", "/en/2", "shop.com/en/", "block"),
        2: ("shop.com", "/de/3", "com/", "allow"), 3: ("myshop.com", "/en/4", "com/", "allow"), 4: ("com", "", None, "allow"),
        5: ("é.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("b:", "//c/d", None, "allow"),
        9: ("net.com", "/\n", "com/", "allow")}
    assert judge_urls(pages.where("false"), RULES, labels).count() == 0


def test_learnt_templates(spark):
    rows, labels = [], []
    for i in range(400):
        kind = ("forum", "news", "sport")[i % 3]
        rows.append((i, f"http://site.org/{kind}/{i}/view"))
        if i % 2:
            labels.append((i, int(kind == "forum" and i % 10 != 1)))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    marks = spark.createDataFrame([*labels, (1, None), (99999, 1)], "page_id long, bad int")
    got = judge_urls(pages.union(pages.limit(1)), RULES, marks).collect()
    assert len(got) == 401
    assert {(r.template, r.verdict) for r in got} == {("/forum/*/view", "block"), ("/news/*/view", "allow"), ("/sport/*/view", "allow")}


def test_small_and_deep_sections_are_judged(spark):
    paths = [f"/s{i % 40}/{i}" for i in range(1200)] + [f"/a/b/c/d/{'bad' if i % 30 == 0 else f'good{i % 30}'}/{i}" for i in range(900)]
    bad = lambda path: path.startswith("/s7/") or "/bad/" in path
    pages = spark.createDataFrame([(i, f"http://site.org{path}") for i, path in enumerate(paths)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(bad(path))) for i, path in enumerate(paths)], "page_id long, bad int")
    got = judge_urls(pages, RULES, labels).collect()
    assert len(got) == len(paths)
    assert {r.path for r in got if r.verdict == "block"} == set(filter(bad, paths))


def test_alike_branches_are_judged_together_at_any_level(spark):
    paths = [f"/{top}/{top}{i % 20}/{i}/item" for i in range(240) for top in ("deals", "news")]
    pages = spark.createDataFrame([(i, f"http://site.org{path}") for i, path in enumerate(paths)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int("/deals/" in path)) for i, path in enumerate(paths) if i < 80], "page_id long, bad int")
    got = judge_urls(pages, RULES, labels).collect()
    assert len({r.template for r in got}) == 40  # two labelled pages for each template are too few to judge it alone
    assert {r.path for r in got if r.verdict == "block"} == {p for p in paths if "/deals/" in p}


def test_very_deep_paths(spark):
    pages = spark.range(12).select(F.col("id").alias("page_id"), F.concat(F.lit("http://trap.org"), F.repeat(F.lit("/again"), 500), F.lit("/"), "id").alias("url"))
    got = judge_urls(pages, RULES, pages.select("page_id", F.lit(1).alias("bad"))).collect()
    assert {(r.template, r.verdict) for r in got} == {("/again" * 500 + "/**", "block")}
