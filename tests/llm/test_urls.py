"""Tests for URL rules and host reputation. All URLs and labels are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from buycast.llm import urls
from buycast.llm.reputation import (
    UrlPolicy,
    classify_urls,
    wilson_lower_bound,
    estimate_prior_strength,
)
from buycast.llm.urls import ALLOW, BLOCK, Rule
from buycast.operators.frames import create_small_df

RULES = [
    Rule(ALLOW, "test"),
    Rule(BLOCK, "a.test", "/en/"),
    Rule(ALLOW, "www.a.test", "/en/"),
]


def collect_url_verdicts(spark, page_urls, labels=(), policy=UrlPolicy()):
    pages = create_small_df(spark, enumerate(page_urls), "page_id long, url string")
    pages = pages.selectExpr("*", "1 AS host", "1 AS _site", "1 AS bad_share")
    labels_df = create_small_df(spark, labels, "url string, is_bad boolean")
    return sorted(
        classify_urls(pages, labels_df, policy).collect(), key=lambda row: row.page_id
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "HTTP://WWW.A.Test/en/X?q=/#": ("www.a.test", "/en/X", "www.a.test/en/", ALLOW),
        "x://deep.m.a.test/en/": ("deep.m.a.test", "/en/", "a.test/en/", BLOCK),
        "x://a.test/EN/": ("a.test", "/EN/", "test/", ALLOW),
        "x://nota.test/en/": ("nota.test", "/en/", "test/", ALLOW),
        "x://a.test?/en/": ("a.test", "", None, ALLOW),
        "x://a.test:80/en/": ("a.test:80", "/en/", None, ALLOW),
        "?\n://É.\nZ/b://c": ("É.\nz", "/b://c", None, ALLOW),
        "a.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "x://" + "h." * 50_000: ("h." * 50_000, "", None, ALLOW),
    }
    actual = collect_url_verdicts(spark, expected, policy=UrlPolicy(RULES))
    assert [(r.host, r.path, r.rule, r.verdict) for r in actual] == list(
        expected.values()
    )


def test_extracts_registered_domain_and_suffix(spark):
    expected = {
        "me@www.shop.co.uk.:8080": ("shop.co.uk", "co.uk"),
        "a.b.c.test": ("c.test", "test"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "alone": ("alone", "alone"),
    }
    columns = urls.domain_and_suffix(
        urls.normalise_host(col("host")), urls.COMPOUND_SUFFIXES
    )
    actual = (
        create_small_df(spark, zip(expected), "host string").select(*columns).collect()
    )
    assert actual == list(expected.values())


def test_reputation_falls_back_to_domain_for_sites_with_few_labels(spark):
    labels = [(f"x://s{n % 4}.good{n % 9}.test/", n % 23 == 0) for n in range(720)]
    labels += [(f"x://s{n % 6}.bad.test/", n % 17 != 0) for n in range(180)]
    labels += [("x://once.good0.test/", True), ("x://once.good0.test/", None)]
    labels += [("x://hacked.good1.test/", True)] * 40
    verdicts = {
        "x://s0.good0.test/": ALLOW,
        "x://once.good0.test/": ALLOW,
        "x://hacked.good1.test:8/": BLOCK,
        "x://s0.bad.test/": BLOCK,
        "x://s0.bad.test/vetted": ALLOW,
        "x://unknown.invalid/": ALLOW,
    }
    unseen_urls = ["x://new.bad.test/", "x://new.other.test/", "x://new.good2.test/"]
    policy = UrlPolicy([Rule(ALLOW, "bad.test", "/vetted")])
    *actual, bad_domain, new_domain, good_domain = collect_url_verdicts(
        spark, [*verdicts, *unseen_urls], labels, policy
    )
    assert [row.verdict for row in actual] == list(verdicts.values())
    assert (
        bad_domain.bad_share
        > 0.8
        > 0.4
        > new_domain.bad_share
        > 0.1
        > good_domain.bad_share
    )


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(40, rng.beta(6, 14, size=4000)).tolist()
    groups = create_small_df(
        spark, [(40, n, 0.3) for n in bad_counts], "pages int, bad int, expected double"
    )
    assert estimate_prior_strength(groups) == pytest.approx(20, rel=0.15)


def test_wilson_lower_bound_approximates_posterior_quantile(spark):
    shapes = [(3.0, 1.0), (8.0, 20.0), (300.0, 100.0)]
    bounds = spark.range(1).select(
        *(wilson_lower_bound(lit(a), lit(b), 0.95) for a, b in shapes)
    )
    quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 10**5), 0.05)
        for shape in shapes
    ]
    assert list(bounds.first()) == pytest.approx(quantiles, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, []) == []
