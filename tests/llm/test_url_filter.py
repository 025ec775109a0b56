"""Tests for URL filtering. All hosts and pages are synthetic."""

import random
from urllib.parse import urljoin

from pyspark.sql.functions import col

from loadbay.llm import urls
from loadbay.llm.url_filter import classify_pages
from tests.helpers import values
from tests.llm.corpora import table, with_conflicting_columns

RULES = [
    ("test", "/", "allow"),
    ("shop.test", "/es/", "block"),
    ("BAD.invalid", None, "block"),
    ("bad.invalid", "/ok", "allow"),
    ("tie.example", "/", "block"),
    ("tie.example", "/", "allow"),
    (None, "/", "block"),
    ("example", "/", None),
]


def _run_url_filter(spark, pages, redirects=()):
    return classify_pages(
        with_conflicting_columns(
            table(spark, "page_id bigint, url string, html string", pages),
            ["host", "node", "verdict"],
        ),
        table(spark, "host string, path string, verdict string", RULES),
        table(spark, "url string, location string", redirects),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Shop.test/es/1?x=/y#z": (
            "www.shop.test",
            "/es/1",
            "shop.test/es/",
            "block",
        ),
        "https://shop.test/ES/": ("shop.test", "/ES/", "test/", "allow"),
        "https://myshop.test/es/": ("myshop.test", "/es/", "test/", "allow"),
        "https://shop.test?next=http://bad.invalid/": ("shop.test", "", None, "allow"),
        "ftp://a.b.bad.invalid": ("a.b.bad.invalid", "", "bad.invalid", "block"),
        "http://bad.invalid/okay": ("bad.invalid", "/okay", "bad.invalid/ok", "allow"),
        "http://tie.example/": ("tie.example", "/", "tie.example/", "allow"),
        f"http://É{'.a' * 50_000}.test/": (
            f"É{'.a' * 50_000}.test",
            "/",
            "test/",
            "allow",
        ),
        "bad.invalid/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = _run_url_filter(
        spark, [(page_id, url, None) for page_id, url in enumerate(expected)]
    )
    assert values(result_df, "host path rule verdict", "page_id") == list(
        expected.values()
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(either):
    pages = [
        (1, "http://a.example/1", '<LINK href="//bad.invalid/page" rel="canonical">'),
        (
            2,
            "https://a.example/dir/2",
            "<meta http-equiv=refresh content='0; URL=../1#top'>" + "<p>" * 200_000,
        ),
        (3, "http://hop0.example/", ""),
        (4, "http://good.test/", "<link rel=canonical href=http://bad.invalid/page>"),
        (
            5,
            "http://b.example/",
            '<!-- <link rel="canonical" href="http://bad.invalid/page"> -->',
        ),
        (
            6,
            "http://c.example/",
            '<link rel="stylesheet" href="http://bad.invalid/page"><link rel="canonical">',
        ),
        (7, "http://loop.example/", None),
        (None, "http://hop9.example/", None),
        (None, "http://hop9.example/", None),
    ]
    redirect_chain = [
        (f"http://hop{hop}.example/", f"http://hop{hop + 1}.example/")
        for hop in range(9)
    ]
    other_redirects = [
        ("http://hop9.example/", "http://a.example/1"),
        ("http://loop.example/", "/"),
        (None, "/"),
        ("", None),
    ]
    blocked = ("block", "bad.invalid/page")
    allowed = ("allow", None)
    assert (
        values(
            _run_url_filter(either, pages, redirect_chain + other_redirects),
            "verdict blocked_alias",
            "page_id",
        )
        == [blocked] * 5 + [allowed] * 4
    )


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y/../x",
        ".",
        "..",
        "../g",
        "../../../g",
        "g/../h",
        "x://y/z",
    ]
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    resolved_df = table(spark, "base string, link string", pairs).select(
        "*", urls.resolve_url(col("base"), col("link"))
    )
    assert all(
        actual == urljoin(base, reference)
        for base, reference, actual in resolved_df.collect()
    )


def test_block_propagation_matches_union_find_on_chain_cycle_and_star_graphs(either):
    rng = random.Random(0)
    sites = [
        "free.example/",
        "a.bad.invalid/",
        "bad.invalid/ok",
        "shop.test/es/",
        "a.test/",
    ]
    addresses = [
        f"{site}{n}"
        for n, site in enumerate(rng.choices(sites, [60, 1, 2, 1, 4], k=400))
    ]
    edges = [(n, n + 1) for n in range(70)] + [
        (n, 80 + (n + 1) % 20) for n in range(80, 100)
    ]
    edges += [(n, 100) for n in range(101, 200)] + [
        tuple(rng.sample(range(200, 400), 2)) for _ in range(90)
    ]
    parents = list(range(len(addresses)))

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    def get_rule_verdict(address):
        host, _, path = address.partition("/")
        matches = [
            (-len(f"{rule_host}{rule_path or ''}"), verdict)
            for rule_host, rule_path, verdict in RULES
            if rule_host and verdict and f".{host}".endswith(f".{rule_host.lower()}")
            if f"/{path}".startswith(rule_path or "")
        ]
        return min(matches, default=(0, None))[1]

    for src, dst in edges:
        parents[find_root(src)] = find_root(dst)
    blocked_roots = {
        find_root(n)
        for n, address in enumerate(addresses)
        if get_rule_verdict(address) == "block"
    }
    expected = [
        get_rule_verdict(address)
        or ("block" if find_root(n) in blocked_roots else "allow")
        for n, address in enumerate(addresses)
    ]

    pages = [(n, f"https://{address}", None) for n, address in enumerate(addresses)]
    result_df = _run_url_filter(
        either, pages, [(pages[src][1], pages[dst][1]) for src, dst in edges]
    )
    assert (
        values(result_df, "verdict", "page_id") == expected
        and 100 < expected.count("block") < 300
    )
