"""URL parsing, rule precedence and Bayesian shrinkage of host reputation scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrsync.llm.queries import URL_RULES, classify_urls
from attrsync.llm.url_reputation import beta_lower_bound, filter_urls
from tests.llm.corpus import collect_by_id, uses_python
from tests.support import to_multiset, make_df

OUTCOME_SCHEMA = "url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://A.Com", "a.com", "", None, "allow"),
        ("http://a.com?x=/en/", "a.com", "", None, "allow"),
        ("http://É.com/X#y?z", "É.com", "/X", "com/", "allow"),
        (
            "x://example.com/en/1?u=http://b.net/es/",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "http://m.WWW.example.com/en/\n",
            "m.www.example.com",
            "/en/\n",
            "www.example.com/en/",
            "allow",
        ),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        (
            "http://a.net/FR/" + "x" * 50_000,
            "a.net",
            "/FR/" + "x" * 50_000,
            None,
            "allow",
        ),
    ] * 2
    pages = make_df(
        spark, "url string, host int, row int", [(case[0], 1, 2) for case in cases]
    )
    result_df = filter_urls(pages, make_df(spark, OUTCOME_SCHEMA, []), URL_RULES)
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)
    assert filter_urls(
        pages.limit(0), make_df(spark, OUTCOME_SCHEMA, [(None, None)])
    ).isEmpty()


def make_outcomes(host, n_bad, n_good):
    return (
        [(f"https://{host}/", True)] * n_bad
        + [(f"https://{host}/", False)] * n_good
        + [(f"https://{host}/", None)]
    )


def get_host_verdicts(spark, hosts, extra_outcomes):
    """Classify ``hosts`` using ``extra_outcomes`` plus labels for one bad and three good domains of four hosts each."""
    domain_counts = {
        "spam.co.uk": (28, 2),
        "fine.co.uk": (2, 28),
        "good.org": (2, 28),
        "nice.org": (2, 28),
    }
    outcomes = [
        row
        for subdomain in "abcd"
        for domain, counts in domain_counts.items()
        for row in make_outcomes(f"{subdomain}.{domain}", *counts)
    ]
    pages = make_df(spark, "url string", [(f"http://{host}/page",) for host in hosts])
    results = collect_by_id(
        filter_urls(pages, make_df(spark, OUTCOME_SCHEMA, outcomes + extra_outcomes)),
        "host",
    )
    return [results[host] for host in hosts]


def test_hosts_with_few_labels_inherit_from_their_registered_domain(spark):
    hosts = [
        "new.spam.co.uk",
        "user@a.spam.co.uk.:8080",
        "new.fine.co.uk",
        "unlucky.good.org",
        "10.0.0.1",
    ]
    results = get_host_verdicts(spark, hosts, make_outcomes("unlucky.good.org", 2, 0))
    assert [row["verdict"] for row in results] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert [row["n_labelled"] for row in results] == [0, 30, 0, 2, 0]
    assert results[2]["bad_rate"] < results[3]["bad_rate"] < 0.3


def test_host_with_many_labels_overrides_domain_prior(spark):
    results = get_host_verdicts(
        spark,
        ["hacked.nice.org", "a.nice.org"],
        make_outcomes("hacked.nice.org", 200, 5),
    )
    assert [row["verdict"] for row in results] == ["block", "allow"]


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [(0.5, 0.5), (1.0, 9.0), (3.0, 1.0), (20.5, 0.5), (200.0, 700.0)]
    bounds_df = make_df(spark, "a double, b double", shapes).select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for a, b, bound in bounds_df.collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05), abs=0.01
        )


def test_query_classifies_every_page_without_python_udfs(spark, small_data):
    result_df = classify_urls(spark, small_data)
    results = collect_by_id(result_df, "page_id")
    assert (
        not uses_python(result_df)
        and len(results) == spark.read.parquet(f"{small_data}/pages.parquet").count()
    )
    assert {row["verdict"] for row in results.values()} == {"allow", "block"}
    assert any(row["n_labelled"] for row in results.values())


def test_page_with_multiple_labels_is_counted_once(spark, tmp_path):
    pages = [(page_id, f"https://site.test/{page_id}") for page_id in range(4)]
    labels = [
        *[(0, 0, 0)] * 100,
        (0, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (3, None, None),
        (None, 0, 1),
    ]
    make_df(spark, "page_id long, url string", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    results = classify_urls(spark, str(tmp_path)).collect()
    assert [(row.n_labelled, row.verdict) for row in results] == [(3, "allow")] * 4
