"""Tests for URL rules and host reputation. All hosts here are fictitious."""

import numpy as np
import pytest

from highwater.llm.queries import URL_RULES, label_page_outcomes
from highwater.llm.url_filter import UrlRule, host_reputation, classify_urls
from highwater.runtime import create_small_df
from tests.support import collect_by_key


def outcomes(spark, counts):
    rows = [
        (f"http://{host}/", n < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for n in range(page_count)
    ]
    return create_small_df(spark, [*rows, (None, None)], "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "https://WWW.Example.ORG/es/1?x=/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://com/fr/"
        + "x" * 100_000: ("com", "/fr/" + "x" * 100_000, "com/fr/", "allow"),
    }
    pages_df = create_small_df(
        spark,
        [(url, "own", "own") for url in cases] * 2,
        "url string, host string, row string",
    )
    actual = classify_urls(pages_df, outcomes(spark, {}), URL_RULES).collect()
    assert len(actual) == 2 * len(cases) and {row.row for row in actual} == {"own"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == cases


def test_reputation_is_pooled_by_domain_and_blocking_requires_evidence(spark):
    counts = {f"h{n}.spam.co.uk": (19, 20) for n in range(5)}
    counts |= {f"h{n}.site{m}.co.uk": (n % 3, 20) for n in range(5) for m in range(6)}
    counts |= {"unlucky.site0.co.uk": (1, 1)}
    verdicts = {
        "http://h0.spam.co.uk/": "block",
        "http://new.spam.co.uk:8080/": "block",
        "http://h1.spam.co.uk/docs/": "allow",
        "http://unlucky.site0.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    pages_df = create_small_df(spark, zip(verdicts), "url string")
    rules = [UrlRule("allow", "spam.co.uk", "/docs/")]
    assert {
        row.url: row.verdict
        for row in classify_urls(pages_df, outcomes(spark, counts), rules).collect()
    } == verdicts


def test_shrinkage_estimates_approximate_posterior_under_true_prior(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 6, 4_000)
    page_counts = rng.integers(1, 20, 4_000)
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = [f"h{n}.site.test" for n in range(4_000)]
    labelled_df = outcomes(
        spark, dict(zip(hosts, zip(bad_counts.tolist(), page_counts.tolist())))
    )
    actual = collect_by_key(
        host_reputation(create_small_df(spark, [], "host string"), labelled_df), "host"
    )
    estimates, lower_bounds = np.array(
        [(actual[host].bad_rate, actual[host].bad_rate_bound) for host in hosts]
    ).T
    assert estimates == pytest.approx((bad_counts + 2) / (page_counts + 8), abs=0.04)
    assert np.mean((estimates - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / page_counts - true_rates) ** 2
    )
    assert 0.9 < np.mean(lower_bounds < true_rates) < 0.98


def test_classify_urls_handles_empty_input(spark):
    empty_df = create_small_df(spark, [], "url string, bad boolean")
    assert classify_urls(empty_df, empty_df).count() == 0


def test_pages_inherit_document_labels(spark):
    urls = [
        "http://a/en/1",
        "http://a/2.html?p=1",
        "http://a/3/",
        "http://a/4",
        "http://1/",
        None,
    ]
    rows = [(1, 1, 0), (2, 0, None), (3, 1, 1), (None, 0, 1)]
    labels_df = create_small_df(spark, rows, "doc_id long, quality int, toxic int")
    actual_df = label_page_outcomes(
        create_small_df(spark, enumerate(urls), "page_id long, url string"), labels_df
    )
    assert dict(actual_df.collect()) == dict(zip(urls, [False, True, True]))
