import fnmatch

import numpy as np

from factorlab.llm.url_filter import GlobAutomaton, Rule, judge_urls

RULES = [Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"), Rule("net", "/es/", "block")]
URLS = {
    "http://www.Example.com/en/a?x#y": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
    "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://com": ("com", "", None, "allow"),
    "http://x.net/es/com/": ("x.net", "/es/com/", "net/es/", "block"),
    "http://x.org/a.net/es/": ("x.org", "/a.net/es/", None, "allow"),
    "ftp://hÉ.net?u=http://b.com/": ("hÉ.net", "", None, "allow"),
    "no scheme.com/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://long.net/es/" + "p" * 100_000: ("long.net", "/es/" + "p" * 100_000, "net/es/", "block"),
}


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(URLS)], "page_id long, url string, host string, verdict int")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(URLS.values()))
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, [], default="block").collect()} == {"block"}


def test_automaton_equals_one_pattern_at_a_time():
    rng = np.random.default_rng(2)
    draw = lambda letters, n: "".join(rng.choice(list(letters), rng.integers(0, n)))
    patterns = [draw("aab*?", 9) for _ in range(150)] + ["*", "", "**a", "a" * 70 + "*"]
    strings = [draw("ab", 12) for _ in range(300)] + ["", "a" * 75]
    got = GlobAutomaton(patterns).match([s.encode() for s in strings])
    want = np.array([[fnmatch.fnmatchcase(s, p) for p in patterns] for s in strings])
    assert (got == want).all()
