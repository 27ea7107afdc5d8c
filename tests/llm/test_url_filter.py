"""Tests for URL filtering. All hosts and pages here are synthetic."""

import random
import re

import numpy as np
import pytest

from roadrate.llm.queries import URL_RULES, url_verdicts
from roadrate.llm.url_filter import (
    RULE_SCHEMA,
    GraphSettings,
    extract_host_links,
    classify_urls,
    personalized_pagerank,
)
from roadrate.session import create_local_df
from tests.llm import support
from tests.llm.support import SCHEMAS, records, sample, write_corpus
from tests.support import data_dir, collect_by_key, rows

EDGE_CASE_URLS = [
    *[
        None,
        "",
        "example.org/es/",
        "://org/",
        "http://org",
        "http://org/",
        "http://borg/",
        "http://a.org?x=/es/",
    ],
    *[
        "HTTP://WWW.EXAMPLE.ORG/es/x",
        "http://example.org/ES/x",
        "http://example.org/es",
        "http://notexample.org/es/",
    ],
    *[
        "http://example.org/en/12#a",
        "http://example.org/en/21",
        "http://example.org:80/es/",
        "http://É.com/fr/?q",
    ],
    *[
        "x://a.com/de/?u=http://b.org/",
        "http://a.com\n/de/",
        "http://a.com/de/\nx",
        "http://" + "a." * 50_000 + "org/",
    ],
]


def reference_rule_match(url: str | None) -> tuple:
    after_scheme = url.partition("://")[2] if url else ""
    raw_host = re.split("[/?#]", after_scheme)[0]
    host, path = (
        re.sub("[A-Z]", lambda match: match[0].lower(), raw_host),
        re.split("[?#]", after_scheme[len(raw_host) :])[0],
    )
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def create_linked_pages_df(spark, links: dict[str, str]):
    pages = [
        (
            page_id,
            f"http://{host}/",
            "".join(
                f'<a href="https://{target}/x">x</a>' for target in targets.split()
            ),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    return create_local_df(spark, pages, SCHEMAS["pages"])


@pytest.mark.parametrize("odd", [False, True])
def test_longest_matching_rule_takes_precedence(spark, tmp_path, odd):
    urls = (
        dict(enumerate(EDGE_CASE_URLS))
        if odd
        else {page["page_id"]: page["url"] for page in sample("pages")}
    )
    folder = (
        write_corpus(tmp_path, pages=list(urls.items())) if odd else data_dir("sf0.01")
    )
    actual = records(url_verdicts(spark, folder), "page_id")
    assert [row["page_id"] for row in actual] == sorted(urls)
    for row in actual:
        host, path, rule, verdict = reference_rule_match(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == (
            verdict or ("block" if row["distrust"] > row["trust"] else "allow")
        )


def test_extracts_only_followable_links_to_other_hosts(spark):
    html = """<A class=x HREF='HTTP://One.test/a'> <a href=//two.test> <a\nhref = "https://one.test?q"> <a href="/own">
        <a href="http://own.test/"> <a rel="external nofollow" href="http://no.test"> <a data-href="http://no.test">
        <img src="http://no.test"> <a href="mailto:x@no.test"> <a href="/go?to=http://no.test">"""
    input_rows = [
        (1, "http://own.test/", html),
        (2, None, html),
        (3, "http://x", None),
        (4, "http://y", "<a " * 300_000),
    ]
    pages = create_local_df(spark, input_rows, SCHEMAS["pages"])
    assert rows(extract_host_links(pages)) == [
        ("own.test", "one.test"),
        ("own.test", "two.test"),
    ]


def test_pagerank_matches_linear_system_solution(spark, spread_out):
    rng = random.Random(1)
    n_hosts = 60
    seeds = [0, 1, 2]
    links = {tuple(rng.sample(range(n_hosts), 2)) for _ in range(120)} | {
        (host, 5) for host in range(6, 30)
    }
    transition_matrix = np.zeros((n_hosts, n_hosts))
    for host, target in links:
        transition_matrix[target, host] = 1
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    expected = np.linalg.solve(
        np.eye(n_hosts) - 0.4 * transition_matrix,
        0.6 * np.isin(np.arange(n_hosts), seeds),
    )

    ranks = personalized_pagerank(
        create_local_df(spark, list(links), "host int, target int"),
        create_local_df(spark, [(seed,) for seed in seeds * 2], "host int"),
        GraphSettings(damping=0.4, tolerance=1e-4),
    )
    actual = collect_by_key(ranks, "host", "rank")
    assert (
        sum(abs(actual.get(host, 0) - expected[host]) for host in range(n_hosts)) < 1e-4
    )


def test_unrelated_seeds_do_not_cause_premature_convergence(spark):
    chain_df = create_local_df(
        spark, [(0, -1), (-1, -2), (-2, -3)], "host bigint, target bigint"
    )
    ranks = personalized_pagerank(chain_df, spark.range(10_000).toDF("host"))
    expected = {-hops: 0.15 * 0.85**hops for hops in range(4)}
    assert collect_by_key(ranks.filter("host <= 0"), "host", "rank") == pytest.approx(
        expected
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good.test": "news.test",
        "news.test": "outer.test",
        "outer.test": "farm.test",
        "farm.test": "bad.test casino-royal.test",
        "feeder.test": "farm.test",
        "bad.test": "victim.test",
        "victim.test": "",
        "tout.test": "uncrawled.bad.test",
        "flatterer.test": "good.test",
    }
    rules = create_local_df(
        spark, [("allow", "good.test", "/"), ("block", "bad.test", "/")], RULE_SCHEMA
    )
    classified_df = classify_urls(
        create_linked_pages_df(spark, links),
        rules,
        GraphSettings(blocked_words=("casino",)),
    )
    actual = {
        row["host"].removesuffix(".test"): row
        for row in records(classified_df, "page_id")
    }
    assert {host for host, row in actual.items() if row["verdict"] == "block"} == {
        "farm",
        "feeder",
        "bad",
        "tout",
    }
    assert actual["news"]["trust"] == pytest.approx(0.15 * 0.85)
    assert actual["farm"]["distrust"] == pytest.approx(2 * 0.15 * 0.85)
    assert actual["victim"]["distrust"] == actual["flatterer"]["trust"] == 0


@pytest.mark.parametrize("size", [13, 3000])
def test_blocks_link_farms_of_any_size_without_false_positives(spark, size):
    padding = " ".join(f"other{i}.test" for i in range(20))
    blocked = {"relay.test": "bad.test", "portal.test": f"bad.test {padding}"}
    allowed = {
        "good.test": "news.test",
        "news.test": f"bad.test direct0.test {padding}",
    }
    for i in range(size):
        blocked[f"direct{i}.test"] = "bad.test"
        blocked[f"padded{i}.test"] = f"bad.test {padding}"
        blocked[f"relayed{i}.test"] = "relay.test"
        allowed[f"reader{i}.test"] = "portal.test"
    rules = create_local_df(
        spark, [("allow", "good.test", "/"), ("block", "bad.test", "/")], RULE_SCHEMA
    )
    actual = collect_by_key(
        classify_urls(create_linked_pages_df(spark, blocked | allowed), rules),
        "host",
        "verdict",
    )
    assert sum(actual[host] == "block" for host in blocked) == len(blocked)
    assert sum(actual[host] == "allow" for host in allowed) == len(allowed)


def test_handles_duplicates_tied_rules_and_conflicting_columns(spark):
    pages = create_local_df(
        spark, [(None, "http://a.test/x", None)] * 2, SCHEMAS["pages"]
    )
    rules = [
        ("allow", "a.test", "/"),
        ("block", "A.test", "/"),
        ("allow", None, "/x"),
        (None, "a.test", "/x"),
    ]
    classified_df = classify_urls(
        support.with_conflicting_columns(pages, "host", "verdict"),
        create_local_df(spark, rules, RULE_SCHEMA),
    )
    assert (
        rows(classified_df, "host", "rule", "verdict")
        == [("a.test", "a.test/", "block")] * 2
    )
    support.assert_conflicting_columns_preserved(classified_df)
