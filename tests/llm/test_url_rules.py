import random

from rosterlink.llm import url_rules


def expected(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min(i for i in [*(rest.find(c) for c in "/?#"), len(rest)] if i >= 0)
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((len(rule), rule, verdict))
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_the_longest_fitting_rule_wins(spark):
    rng = random.Random(2)
    labels = ["a", "b", "a-b", "net", "org"]
    name = lambda n: ".".join(rng.choices(labels, k=n))
    rules = {f"{name(rng.randint(1, 4))}/{rng.choice(['', 'x', 'x/y'])}": rng.choice(["allow", "block"]) for _ in range(40)}
    urls = [f"http://{name(rng.randint(1, 5))}{rng.choice(['', '/', '/x', '/x/y/z?q', '?/x', '#x'])}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "HTTP://A.NET/X", "http://a.net://b", urls[0]]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame([*rules.items(), (None, "block")], "rule string, verdict string")
    rows = url_rules.judge_urls(pages, table).collect()
    assert len(rows) == len(urls)
    for r in rows:
        url = r["row"]["url"]
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected(url, rules.items()), url
    assert {r["rule"] for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {None}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0
