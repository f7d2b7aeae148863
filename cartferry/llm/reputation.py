"""Filter URLs by explicit rules and by the empirical-Bayes reputation of their hosts.

The model is hierarchical: each host's unknown bad-page rate is drawn from a beta distribution
centred on the rate of its registered domain. Domain rates are in turn centred on the rate of their
public suffix, and suffix rates on the global rate. The prior strength at each level is estimated
from labelled pages by the method of moments. A host with few labels is therefore shrunk towards
related hosts, while one with many is scored mostly on its own data. A host is blocked when the
lower bound of its posterior exceeds the threshold.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.text import null_to_empty
from cartferry.llm.steps import materialize_and_cleanup, settle
from cartferry.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"
RULE_VERDICT_TYPE = "struct<rule: string, verdict: string>"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95

# Bounds on prior strength, as pseudo-counts of labelled pages. The minimum is also the default
# when there is too little data to estimate the strength.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 200.0


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. The result is an empty string if there is no host.
    """
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``, or an empty string if there is none."""
    return _url_part(url, 2)


def host_reputation(
    pages: DataFrame,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute ``(site, domain, suffix, labelled, bad, bad_share, bad_share_bound)`` per site.

    ``pages`` must have ``url`` and ``bad`` columns, with ``bad`` null for unlabelled pages. A site
    is a host without user info, port or trailing dot. ``bad_share`` is the posterior mean of its
    bad-page rate, and ``bad_share_bound`` is an approximate lower bound at the given
    ``confidence``. The additional columns ``domain_shares`` and ``suffix_shares`` hold both values
    as fallbacks for an unseen site in the same domain or suffix.

    Null and malformed URLs are grouped into one site with an empty name. Duplicate rows are each
    counted, other columns are ignored and empty input produces an empty result.
    """

    def build() -> DataFrame:
        bad = F.col("bad").cast("boolean")
        site_counts = pages.groupBy(
            _normalize_host(url_host(F.col("url"))).alias("site")
        ).agg(F.count(bad).alias("labelled"), F.count_if(bad).alias("bad"))
        sites = settle(
            site_counts.withColumns(_domain_and_suffix(F.col("site"), suffixes))
        )
        sums = [F.sum(name).alias(name) for name in ("labelled", "bad")]
        domains = settle(sites.groupBy("world", "suffix", "domain").agg(*sums))
        by_suffix = settle(domains.groupBy("world", "suffix").agg(*sums))
        uniform_prior = {"prior": F.lit(0.5), "strength": F.lit(WEAKEST_PRIOR)}
        level = by_suffix.groupBy("world").agg(*sums).withColumns(uniform_prior)
        domains = domains.unionByName(
            _placeholder_children(by_suffix, "suffix", "domain")
        )
        sites = sites.unionByName(
            _placeholder_children(domains.filter("domain != suffix"), "domain", "site")
        )
        for children, parent_key in (
            (by_suffix, "world"),
            (domains, "suffix"),
            (sites, "domain"),
        ):
            level = _with_priors(children, level, parent_key)

        concentration = F.col("labelled") + F.col("strength")
        mean = (F.col("bad") + F.col("strength") * F.col("prior")) / concentration
        scores = level.select(
            *("site", "domain", "suffix", "labelled", "bad"),
            mean.alias("bad_share"),
            beta_lower_bound(mean, concentration, confidence).alias("bad_share_bound"),
        )
        return _with_fallback_shares(scores)

    return materialize_and_cleanup(build)


def filter_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, bad_share, bad_share_bound)`` per input row.

    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    If no rule matches, ``rule`` is null and the verdict comes from ``host_reputation``. An unseen
    site falls back to its domain's estimate, then its suffix's, and is allowed if both are unknown.
    A URL that is null or has no ``://`` gets an empty host and path, and all such pages count as
    one site. Ids may be null, duplicate rows are preserved, other columns are ignored and empty
    input produces an empty result.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(
                RULE_VERDICT_TYPE
            ),
        )
        for rule in sorted(rules, key=_precedence)
    ]
    matched_rule = F.coalesce(*rule_matches, F.lit(None).cast(RULE_VERDICT_TYPE))
    estimate = F.coalesce("site_shares", "domain_shares", "suffix_shares")
    reputation_verdict = F.when(
        estimate["bad_share_bound"] > max_bad_share, BLOCK
    ).otherwise(ALLOW)

    url = F.col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    with_site = parsed.withColumn("site", _normalize_host(host))
    hierarchy = _domain_and_suffix(F.col("site"), suffixes)
    joined = keyed = with_site.withColumns(
        {key: _placeholder_name(hierarchy[key]) for key in ("domain", "suffix")}
    )
    site_shares = reputation.select(
        "site", F.struct("bad_share", "bad_share_bound").alias("site_shares")
    )
    joined = salted_join(joined, site_shares, "site", "left", keyed)
    for level in ("domain", "suffix"):
        name = f"{level}_shares"
        shares = reputation.groupBy(_placeholder_name(F.col(level)).alias(level)).agg(
            F.max(name).alias(name)
        )
        joined = salted_join(joined, shares, level, "left", keyed)
    return joined.select(
        *parsed.columns,
        matched_rule["rule"].alias("rule"),
        F.coalesce(matched_rule["verdict"], reputation_verdict).alias("verdict"),
        *(estimate[name].alias(name) for name in ("bad_share", "bad_share_bound")),
    )


def beta_lower_bound(mean: Column, concentration: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile with a moment-matched Wilson bound."""
    z = NormalDist().inv_cdf(confidence)
    n = concentration + 1
    margin = z * F.sqrt(mean * (1 - mean) / n + z * z / (4 * n * n))
    return F.greatest((mean + z * z / (2 * n) - margin) / (1 + z * z / n), F.lit(0.0))


def _precedence(rule: Rule) -> tuple:
    if rule.verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a rule allows or blocks, but this one says {rule.verdict!r}")
    return -len(rule.host + rule.path), -len(rule.host), rule.verdict != BLOCK


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        null_to_empty(url.cast("string")), "://([^/?#]*)([^?#]*)", group
    )


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _domain_and_suffix(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive the registered domain and suffix. An IP address is its own domain, with no suffix."""
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*])\z")
    suffix = F.when(is_ip_address, "")
    domain = F.when(is_ip_address, site)
    for n_labels in sorted({s.count(".") + 1 for s in suffixes}, reverse=True):
        tail = F.substring_index(site, ".", -n_labels)
        suffix = suffix.when(tail.isin(*suffixes), tail)
        domain = domain.when(
            tail.isin(*suffixes), F.substring_index(site, ".", -n_labels - 1)
        )
    return {
        "world": F.lit(0),
        "suffix": suffix.otherwise(F.substring_index(site, ".", -1)),
        "domain": domain.otherwise(F.substring_index(site, ".", -2)),
    }


def _placeholder_name(parent: Column) -> Column:
    """Build the placeholder key for an unseen child. Real hosts never contain a question mark."""
    return F.regexp_replace(parent, r"^(\?\.)?", "?.")


def _placeholder_children(
    parents: DataFrame, parent_key: str, child_key: str
) -> DataFrame:
    """Create one unlabelled placeholder row per parent to represent its unseen children."""
    columns = {
        child_key: _placeholder_name(F.col(parent_key)),
        "labelled": F.lit(0),
        "bad": F.lit(0),
    }
    return parents.withColumns(columns)


def _with_fallback_shares(scores: DataFrame) -> DataFrame:
    """Drop placeholder rows and join their scores to real sites as domain and suffix fallbacks."""
    is_placeholder = F.col("site").startswith("?")
    shares = scores.filter(is_placeholder).select(
        "site", F.struct("bad_share", "bad_share_bound")
    )
    join_keys = {
        f"new_to_{level}": _placeholder_name(F.col(level))
        for level in ("domain", "suffix")
    }
    sites = keyed = scores.filter(~is_placeholder).withColumns(join_keys)
    for key, name in zip(join_keys, ("domain_shares", "suffix_shares"), strict=True):
        sites = salted_join(sites, shares.toDF(key, name), key, "left", keyed)
    return sites.drop(*join_keys)


def _with_priors(children: DataFrame, parents: DataFrame, parent_key: str) -> DataFrame:
    """Add each child's beta prior: its mean ``prior`` and its ``strength`` as a page pseudo-count.

    The mean is the parent's posterior excluding the child's own pages, to avoid double counting.
    """
    parent = parents.select(
        parent_key, F.struct("labelled", "bad", "prior", "strength").alias("above")
    )
    joined = settle(salted_join(children, parent, parent_key))
    labelled = F.col("labelled")
    bad = F.col("bad")
    parent = F.col("above")
    prior = (parent["bad"] - bad + parent["strength"] * parent["prior"]) / (
        parent["labelled"] - labelled + parent["strength"]
    )
    strength = F.lit(_prior_strength(joined))
    return joined.select(
        *children.columns, prior.alias("prior"), strength.alias("strength")
    )


def _prior_strength(children: DataFrame) -> float:
    """Estimate the prior strength from the overdispersion among siblings (Kleinman, 1973)."""
    labelled = F.col("labelled")
    parent = F.col("above")
    pooled = parent["bad"] / parent["labelled"]
    sibling_share = 1 - labelled / parent["labelled"]
    variance = pooled * (1 - pooled)
    observed, expected, max_excess = (
        children.filter(labelled > 0)
        .agg(
            F.sum(labelled * (F.col("bad") / labelled - pooled) ** 2),
            F.sum(variance * sibling_share),
            F.sum(variance * sibling_share * (labelled - 1)),
        )
        .first()
    )
    if not max_excess:
        return WEAKEST_PRIOR
    correlation = max((observed - expected) / max_excess, 1 / (1 + STRONGEST_PRIOR))
    return round(max(1 / correlation - 1, WEAKEST_PRIOR), 6)
