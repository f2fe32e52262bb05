import random
import re

from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_dicts
from trinket.llm.queries import URL_RULES
from trinket.llm.urls import BLOCK, RULE_SCHEMA, drop_blocked, evaluate_urls
from trinket.sources.tables import create_small_df


def pages(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def reference_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_example_urls_get_expected_verdicts(spark):
    expected = [
        (
            "HTTP://A.Example.ORG/es/x?y#z",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("x://Ä.com/de/\n://b.org/", "Ä.com", "/de/\n://b.org/", "com/de/", "block"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = pages(spark, [row[0] for row in expected])
    assert_same_rows(
        evaluate_urls(pages_df, create_small_df(spark, URL_RULES, RULE_SCHEMA)),
        expected,
    )


def test_overlapping_rules_match_brute_force(spark, beyond_the_limits):
    rng = random.Random(0)

    def random_address(max_labels, max_path_length):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        path = "/" + "".join(rng.choices("/a😀\uffff\0", k=max_path_length))
        return host, path[: rng.randint(0, max_path_length)]

    rules = [
        (*random_address(3, 4), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = ["x://" + "".join(random_address(4, 6)) for _ in range(900)] + [
        "x://a.a/a"
    ] * 450
    urls.append("x://" + "a." * 20_000 + "ab" + "/a" * 50_000)
    verdicts_df = evaluate_urls(
        pages(spark, urls), create_small_df(spark, rules * 2, RULE_SCHEMA)
    )
    assert_same_rows(verdicts_df, [reference_url_verdict(url, rules) for url in urls])


def test_handles_edge_case_rules_and_conflicting_columns(spark):
    rules = [
        ("A.com", None, "allow"),
        (None, "/", "allow"),
        ("com", "/", None),
        ("", "", "allow"),
    ]
    pages_df = pages(spark, ["x://a.com", "x://b.com/", None])
    pages_df = with_conflicting_columns(
        pages_df, "host", "verdict", "row", "page", "address"
    )
    allowed_df = drop_blocked(
        pages_df, create_small_df(spark, rules, RULE_SCHEMA), default=BLOCK
    )
    assert collect_dicts(allowed_df) == collect_dicts(pages_df)[:1]

    row = (
        evaluate_urls(pages_df, create_small_df(spark, [], RULE_SCHEMA))
        .filter("host = 'a.com'")
        .first()
    )
    assert (row.verdict, row.rule, row.page, row["odd.name"]) == (
        ("allow", None, "mine", "mine")
    )


def test_handles_empty_input(spark):
    assert evaluate_urls(
        pages(spark, []), create_small_df(spark, URL_RULES, RULE_SCHEMA)
    ).isEmpty()
