from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from panelwise.llm import filter_audit, url_filter


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_equals_its_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(filter_audit.filter_interactions(spark, folder), duck(filter_audit.FILTER_INTERACTIONS_SQL, folder))


def test_audit_of_every_order_by_running_it(spark):
    rows = [(i, t, part) for i, (t, part) in enumerate([
        ("ab", "x"), ("ab", None), ("AB", "x"), (None, ""), ("", "x"), ("abab", "y"), ("AB", "x"), ("ab" * 9000, "x"), ("ab" * 9000, "x")])]
    rows += [(None, "ab", "x"), (8, "ab" * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("failed", F.lit("clash"))
    labels = spark.createDataFrame([(0, 1, 0), (2, 1, 1), (6, None, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {0, 2}, {2, 6}
    seen = lambda i, t: i is not None and any(j is not None and j < i and (u or "") == t for j, u, _ in rows)
    fails = {"S": lambda i, t: len(t) < 4, "U": lambda i, t: t.isupper(), "R": seen}
    expected = {}
    for part in {p or "" for _, _, p in rows}:
        mine = [(i, t or "") for i, t, p in rows if (p or "") == part]
        shares = Counter()
        for order in permutations("SUR"):
            left, gone = mine, []
            for step, name in enumerate(order, 1):
                out = [r for r in left if fails[name](*r)]
                left = [r for r in left if not fails[name](*r)]
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(fails[name](*r) for r in gone),
                    sum([n for n in fails if fails[n](*r)] == [name] for r in mine),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
                gone = gone + out
                shares[name] += len(out)
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(shares[order[step - 1]])
    filters = {"S": F.length("text") < 4, "U": F.col("text").rlike("^[A-Z]+$")}
    found = filter_audit.audit(docs, labels, filters, repeats="R").collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected
    assert filter_audit.audit(docs.limit(0), labels, filters).count() == 0


def test_many_copies_are_joined_in_parts(spark):
    rows = spark.range(500).select("id", F.when(F.col("id") % 5 < 3, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    again = filter_audit.repeated_rows(rows, "id", "text", task_rows=20)
    assert {r["id"] for r in again.collect()} == {i for i in range(1, 500) if i % 5 < 3}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_judged_pages_equal_their_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same(url_filter.judged_pages(spark, folder), duck(url_filter.JUDGED_PAGES_SQL, folder))


def test_urls_against_every_rule(spark, scratch):
    rules = [("a.org", "/", "block"), ("A.org", "/x", "allow"), ("org", "/x/y", "block"), ("b.a.org", None, "allow"),
             ("a.org", "/", "allow"), ("", "/", "block"), (None, "/", "block"), ("c", "/", None), ("é.fr", "/ö", "block")]
    urls = [None, "", "a.org/", "http://a.org", "http://a.org/", "HTTP://u@A.ORG/x/y?q", "s://b.a.org#f", "s://xa.org/x/y/z",
            "s://.a.org/", "s://org/x/y", "s://é.fr/ö", "s://É.fr/ö", "s://t/://a.org/", "s://" + "a." * 20_000 + "org/x/y"]
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)) + [(4, urls[4])], "page_id int, url string").withColumn("host", F.lit(1))
    known = {("a.org", "/"): "block", ("a.org", "/x"): "allow", ("org", "/x/y"): "block", ("b.a.org", ""): "allow", ("é.fr", "/ö"): "block"}
    # A digest that most rules share shows that texts are compared.
    for name, digest in (("own", url_filter.xxhash.xxh64_intdigest), ("poor", lambda key: len(key) // 8)):
        index = url_filter.write_index(listed, f"{scratch}/{name}-rules", digest)
        found = url_filter.judge(pages, index, "block", digest=digest).collect()
        assert len(found) == len(urls) + 1
        for row in found:
            fits = [(-len(h + p), h + p, v) for (h, p), v in known.items()
                    if f".{row['host']}".endswith(f".{h}") and row["path"].startswith(p)]
            assert (row["rule"], row["verdict"]) == (min(fits)[1:] if fits else (None, "block"))
    hosts = {r["page_id"]: (r["host"], r["path"]) for r in found}
    assert hosts[0] == hosts[2] == ("", "") and hosts[5] == ("u@a.org", "/x/y") and hosts[11] == ("É.fr", "/ö")
    assert url_filter.write_index(listed.limit(0), f"{scratch}/no-rules") is None
    assert url_filter.judge(pages, None).where("verdict = 'allow' AND rule IS NULL").count() == len(urls) + 1
    assert url_filter.judge(pages.limit(0), index).count() == 0
