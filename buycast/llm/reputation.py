"""URL filtering by rules and empirical-Bayes host reputation, using only DataFrame functions.

Each site's bad-page rate has a beta prior centred on the other sites in its registered domain.
Domains are in turn shrunk towards the other domains with the same suffix, and suffixes towards
the global rate. Prior strength is estimated from the between-group variance at each level. As a
result, one bad page does not block a site, while a new site under a bad domain inherits its risk.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    when,
)

from buycast.llm import urls
from buycast.operators.frames import unique_column_name
from buycast.operators.lookups import join_lookup
from buycast.session import checkpoint_df

_LEVELS = ("suffix", "domain", "site")
# Lower and upper bounds on prior strength, as pseudo-counts of pages.
_WEAKEST, _STRONGEST = 2.0, 1000.0


@dataclass(frozen=True)
class UrlPolicy:
    """Settings that determine which pages are blocked.

    The longest match in ``rules`` takes precedence. If none matches, a page is blocked when its
    site's bad-page rate exceeds ``max_bad_share`` at the given ``confidence`` level.
    """

    rules: Sequence[urls.Rule] = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    compound_suffixes: Collection[str] = urls.COMPOUND_SUFFIXES


def estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate prior strength by the method of moments from ``pages``, ``bad`` and ``expected``.

    The beta-binomial variance is n p (1 - p) (1 + (n - 1) rho); the strength is 1 / rho - 1 pages.
    """
    pages = col("pages")
    expected = col("expected")
    binomial_var = pages * expected * (1 - expected)
    excess_var = (col("bad") - pages * expected) ** 2 - binomial_var
    rho = groups.agg(
        try_divide(F.sum(excess_var), F.sum(binomial_var * (pages - 1)))
    ).first()[0]
    if rho is None:
        return _WEAKEST
    return _STRONGEST if rho <= 0 else min(max(1 / rho - 1, _WEAKEST), _STRONGEST)


def _sum_page_counts(sites: DataFrame, *keys: str) -> DataFrame:
    return sites.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("pages", "bad"))
    )


def site_posteriors(sites: DataFrame) -> DataFrame:
    """Return the posterior parameters ``alpha`` (bad) and ``beta`` (good) for each ``site``.

    ``sites`` has one row per ``suffix``, ``domain`` and ``site``, with counts of labelled
    ``pages`` and ``bad`` pages. To avoid double counting, a group's own pages are subtracted from
    its parent's posterior before it is used as the group's prior.
    """
    pages, bad, alpha, beta = map(col, ("pages", "bad", "alpha", "beta"))
    total_pages, total_bad = (total or 0 for total in _sum_page_counts(sites).first())
    root_posterior = {
        "alpha": lit(1.0 + total_bad),
        "beta": lit(1.0 + total_pages - total_bad),
    }
    posteriors = None
    for depth, level in enumerate(_LEVELS):
        groups = _sum_page_counts(sites, *_LEVELS[: depth + 1])
        if posteriors is None:
            groups = groups.withColumns(root_posterior)
        else:
            groups = join_lookup(groups, posteriors, [_LEVELS[depth - 1]], [level])
        groups = checkpoint_df(
            groups.withColumn("expected", (alpha - bad) / (alpha + beta - pages))
        )
        prior_strength = estimate_prior_strength(groups)
        posteriors = groups.select(
            level,
            (prior_strength * col("expected") + bad).alias("alpha"),
            (prior_strength * (1 - col("expected")) + pages - bad).alias("beta"),
        )
    return posteriors


def wilson_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound using the Wilson score interval."""
    z = NormalDist().inv_cdf(confidence)
    n = alpha + beta + 1
    mean = alpha / (alpha + beta)
    margin = z * sqrt(mean * (1 - mean) * n + z**2 / 4)
    return (mean * n + z**2 / 2 - margin) / (n + z**2)


def classify_urls(
    pages: DataFrame, labels: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_at_least``.

    ``pages`` has columns ``page_id`` and ``url``; ``labels`` has ``url`` and ``is_bad``. The two
    share columns are the posterior mean and lower bound of the site's bad-page rate.
    Null labels are ignored, duplicate rows are all counted, and URLs that are null or lack ``://``
    are grouped under the empty host. With no labels, any URL not blocked by a rule is allowed.
    """
    host = urls.url_host(col("url"))
    path = urls.url_path(col("url"))
    site = urls.normalise_host(host)
    domain, suffix = urls.domain_and_suffix(col("site"), policy.compound_suffixes)
    sites = checkpoint_df(
        labels.select("url", "is_bad")
        .unionByName(pages.select("url"), allowMissingColumns=True)
        .groupBy(site.alias("site"))
        .agg(count("is_bad").alias("pages"), count_if("is_bad").alias("bad"))
        .withColumns({"domain": domain, "suffix": suffix})
    )
    alpha = col("alpha")
    beta = col("beta")
    join_key = unique_column_name("site", pages)
    reputations = site_posteriors(sites).select(
        col("site").alias(join_key),
        (alpha / (alpha + beta)).alias("bad_share"),
        wilson_lower_bound(alpha, beta, policy.confidence).alias("bad_share_at_least"),
    )

    rule = urls.match_longest_rule(host, path, policy.rules)
    exceeds_threshold = col("bad_share_at_least") > policy.max_bad_share
    verdict = coalesce(
        rule["verdict"], when(exceeds_threshold, urls.BLOCK), lit(urls.ALLOW)
    )
    keyed_pages = pages.drop(*reputations.columns).withColumn(join_key, site)
    return (
        join_lookup(keyed_pages, reputations, [join_key], ["page_id", "url"])
        .withColumns(
            {"host": host, "path": path, "rule": rule["name"], "verdict": verdict}
        )
        .drop(join_key)
    )
