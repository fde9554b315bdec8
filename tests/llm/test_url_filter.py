"""Tests for URL rules and host reputation. All hosts and labels are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from railtally.llm import queries
from railtally.llm.url_filter import ALLOW, BLOCK, Rule, fit_reputation, classify_urls
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import table

LABELLED_URL_SCHEMA = "url string, bad boolean"


def outcomes(spark, host_counts):
    rows = [
        (f"https://{host}/{page}", page < bad_count)
        for host, (bad_count, page_count) in host_counts.items()
        for page in range(page_count)
    ]
    return table(
        spark,
        LABELLED_URL_SCHEMA,
        [*rows, (None, True), ("no scheme", True), ("x://y.z", None)],
    )


def make_urls_df(spark, *urls):
    return table(spark, "url string", [(url,) for url in urls])


@pytest.fixture(scope="module")
def reputation(spark):
    host_counts = {f"www.site{n}.co.uk": (n % 3, 20) for n in range(20)}
    host_counts |= {f"blog.site{n}.co.uk": (n % 2, 20) for n in range(20)}
    host_counts |= {f"h{n}.spam.co.uk": (19, 20) for n in range(5)}
    host_counts |= {"once.site0.co.uk": (1, 1), "hacked.site1.co.uk": (60, 60)}
    return fit_reputation(outcomes(spark, host_counts))


def test_parses_urls_and_applies_longest_matching_rule(spark, reputation):
    cases = [
        ("https://A.COM/Path?q=/x#y", "a.com", "/Path", "com/", ALLOW),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
        (
            "x://a.www.example.com/en/#z",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", BLOCK),
        ("http://a.net/es", "a.net", "/es", None, ALLOW),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, ALLOW),
        ("http://Ä.com?/en/", "Ä.com", "", None, ALLOW),
        ("http://a.org/" + "x" * 10**6, "a.org", "/" + "x" * 10**6, None, ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, None, "", "example.com/en/")),
    ]
    urls_df = make_urls_df(spark, *(case[0] for case in cases))
    conflicting_df = urls_df.withColumns(
        {name: F.lit(0) for name in ("host", "verdict", "name", "mean")}
    )
    classified_df = classify_urls(conflicting_df, reputation, queries.URL_RULES)
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_block_rule_takes_precedence_on_tie(spark, reputation):
    rules = [Rule(ALLOW, "a.org"), Rule(BLOCK, "a.org")]
    assert (
        classify_urls(make_urls_df(spark, "x://a.org/"), reputation, rules)
        .first()
        .verdict
        == BLOCK
    )


def test_parent_domain_prior_dominates_only_for_low_volume_hosts(spark, reputation):
    expected_verdicts = {
        "x://h0.spam.co.uk/": BLOCK,
        "x://user@H0.spam.co.uk.:8080/": BLOCK,
        "x://unseen.spam.co.uk/": BLOCK,
        "x://hacked.site1.co.uk/": BLOCK,
        "x://once.site0.co.uk/": ALLOW,
        "x://www.site2.co.uk/": ALLOW,
        "x://unseen.co.uk/": ALLOW,
        "x://10.0.0.1/": ALLOW,
    }
    classified_df = classify_urls(make_urls_df(spark, *expected_verdicts), reputation)
    assert_rows(classified_df.select("url", "verdict"), list(expected_verdicts.items()))


def test_fit_recovers_known_beta_prior(spark):
    rng = random.Random(0)
    rates = [rng.betavariate(3, 7) for _ in range(400)]
    bad_counts = [sum(rng.random() < rate for _ in range(30)) for rate in rates]
    model = fit_reputation(
        outcomes(
            spark, {f"h{n}.a.org": (count, 30) for n, count in enumerate(bad_counts)}
        )
    )
    assert model.strengths["site"] == pytest.approx(10, rel=0.25)
    assert model.overall_mean == pytest.approx(0.3, abs=0.03)


def test_handles_empty_input(spark, reputation):
    empty_model = fit_reputation(table(spark, LABELLED_URL_SCHEMA, []))
    classified_df = classify_urls(make_urls_df(spark, "x://a.org/"), empty_model)
    assert_rows(classified_df.select("bad_share", "verdict"), [(0.5, ALLOW)])
    assert classify_urls(make_urls_df(spark), reputation).isEmpty()


def test_classifies_all_pages_without_python_udfs_or_cross_joins(spark, sample_data):
    verdicts_df = queries.page_verdicts(spark, sample_data)
    assert (
        verdicts_df.count() == queries.read_table(spark, sample_data, "pages").count()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
