"""Tests for URL rules and host reputation against worked examples. All hosts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartferry.llm.queries import URL_RULES
from cartferry.llm.reputation import (
    Rule,
    beta_lower_bound,
    filter_urls,
    host_reputation,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def make_labelled_pages(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(0, f"http://{host}/{n}", n < n_bad) for n in range(n_bad + n_good)]


def test_longest_matching_rule_applies_to_edge_case_urls(table):
    long_path = "/" + "x" * 100_000
    cases = {
        "s://B.EXAMPLE.com/en/1?a=/b": (
            "b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "://a.www.example.com/en/#x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?q=http://a.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        f"http://tie.example{long_path}": (
            "tie.example",
            long_path,
            "tie.example/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(PAGES_SCHEMA, [*[(None, None)] * 2, *enumerate(cases)])
    rules = [
        *URL_RULES,
        Rule("allow", "tie.example", "/"),
        Rule("block", "tie.example", "/"),
    ]
    verdicts_df = filter_urls(pages_df, host_reputation(pages_df), rules)
    actual = [row[1:5] for row in collect_sorted_rows(verdicts_df)]
    assert actual == [cases[None], cases[None], *cases.values()]


def test_small_samples_shrink_to_domain_prior_and_large_samples_override_it(table):
    rows = [
        *(
            row
            for n in range(12)
            for row in make_labelled_pages(f"h{n % 3}.fine{n // 3}.example", 1, 19)
        ),
        *(
            row
            for n in range(4)
            for row in make_labelled_pages(f"h{n}.spam.co.uk", 19, 1)
        ),
        *make_labelled_pages("fair.co.uk", 1, 19),
        *make_labelled_pages("unlucky.fine0.example", 2, 0),
        *make_labelled_pages("user@hacked.fine1.example.:8080", 90, 10),
        *make_labelled_pages("10.0.0.1", 0, 3),
        (0, "http://new.spam.co.uk/", None),
        (0, "http://new.fine0.example/", None),
    ]
    pages_df = table(PAGES_SCHEMA, rows)
    reputation_df = host_reputation(pages_df, confidence=0.8)
    sites = {row.site: row for row in reputation_df.collect()}
    assert sites["new.spam.co.uk"][1:5] == ("spam.co.uk", "co.uk", 0, 0)
    assert sites["hacked.fine1.example"][1:5] == ("fine1.example", "example", 100, 90)
    assert sites["10.0.0.1"][1:3] == ("10.0.0.1", "")
    assert (
        sites["new.fine0.example"].bad_share
        < 0.15
        < 0.85
        < sites["new.spam.co.uk"].bad_share
    )
    assert (
        sites["new.fine0.example"].bad_share
        < sites["unlucky.fine0.example"].bad_share
        < 0.6
    )

    verdicts_df = filter_urls(pages_df, reputation_df, [Rule("allow", "h0.spam.co.uk")])
    assert {
        host
        for (host,) in collect_sorted_rows(
            verdicts_df.filter("verdict = 'block'"), "host"
        )
    } == {
        *(f"{name}.spam.co.uk" for name in ("h1", "h2", "h3", "new")),
        "user@hacked.fine1.example.:8080",
    }


def reference_posteriors(counts: dict[tuple, tuple[int, int]]) -> dict[tuple, float]:
    """Compute the posterior mean per ``(suffix, domain, host)`` from bad and labelled page counts."""
    priors = {(): (0.5, 2.0)}

    def sum_counts(path: tuple) -> np.ndarray:
        return sum(
            np.array(site_counts)
            for site, site_counts in counts.items()
            if site[: len(path)] == path
        )

    for depth in (1, 2, 3):
        paths = {site[:depth] for site in counts}
        excess_variance = 0
        scale = 0
        for path in paths:
            (n_bad, n), (parent_bad, parent_n) = sum_counts(path), sum_counts(path[:-1])
            if n:
                sampling_variance = (
                    parent_bad
                    / parent_n
                    * (1 - parent_bad / parent_n)
                    * (1 - n / parent_n)
                )
                excess_variance += (
                    n * (n_bad / n - parent_bad / parent_n) ** 2 - sampling_variance
                )
                scale += sampling_variance * (n - 1)
        prior_strength = max(1 / max(excess_variance / scale, 1 / 201) - 1, 2)
        for path in paths:
            (n_bad, n), (mean, weight) = (
                sum_counts(path[:-1]) - sum_counts(path),
                priors[path[:-1]],
            )
            priors[path] = (n_bad + weight * mean) / (n + weight), prior_strength
    return {
        site: (n_bad + priors[site][1] * priors[site][0]) / (n + priors[site][1])
        for site, (n_bad, n) in counts.items()
    }


def test_hierarchical_posteriors_match_reference_including_unseen_sites(table):
    rng, counts = np.random.default_rng(1), {}
    for suffix, bad_rates in (
        ("com", (0.05, 0.1, 0.2, 0.97)),
        ("net", (0.7, 0.8, 0.9)),
    ):
        for domain, bad_rate in enumerate(bad_rates):
            for host, n in enumerate(rng.integers(1, 40, 5)):
                counts[suffix, f"d{domain}", f"h{host}"] = rng.binomial(n, bad_rate), n
    counts |= dict.fromkeys(
        [("com", "d3", "new"), ("com", "d0", "new"), ("net", "x", "y")], (0, 0)
    )
    hosts = [".".join(reversed(site)) for site in counts]
    host_counts = zip(hosts, counts.values(), strict=True)
    train_df = table(
        PAGES_SCHEMA,
        [
            row
            for host, (n_bad, n) in host_counts
            for row in make_labelled_pages(host, n_bad, n - n_bad)
        ],
    )
    unlabelled_df = table(
        PAGES_SCHEMA, enumerate(f"http://{host}/" for host in [*hosts, "a.org"])
    )
    actual = collect_sorted_rows(
        filter_urls(unlabelled_df, host_reputation(train_df)),
        "page_id",
        "bad_share",
        "verdict",
    )
    assert [row[1] for row in actual] == pytest.approx(
        [*reference_posteriors(counts).values(), None]
    )
    assert [actual[i][2] for i in (-4, -3, -1)] == ["block", "allow", "allow"]


def test_shrinkage_estimates_have_lower_error_than_raw_rates(table):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 9, 400)
    bad_counts = rng.binomial(8, true_rates)
    rows = [
        row
        for n, k in enumerate(bad_counts)
        for row in make_labelled_pages(f"{n:03}.a.example", k, 8 - k)
    ]
    reputation_df = host_reputation(table(PAGES_SCHEMA, rows))
    estimates = np.array(
        [rate for _, rate in collect_sorted_rows(reputation_df, "site", "bad_share")]
    )
    assert estimates == pytest.approx((3 + bad_counts) / (12 + 8), abs=0.06)
    assert ((estimates - true_rates) ** 2).mean() < 0.5 * (
        (bad_counts / 8 - true_rates) ** 2
    ).mean()


@pytest.mark.parametrize(("a", "b"), [(3, 9), (20, 4), (150, 150)])
def test_lower_bound_approximates_beta_quantile(spark, a, b):
    bound_col = beta_lower_bound(F.lit(a / (a + b)), F.lit(a + b), 0.95)
    (bound,) = spark.range(1).select(bound_col).first()
    samples = np.random.default_rng(0).beta(a, b, 200_000)
    assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.035)


def test_empty_input_returns_no_rows(table):
    pages_df = table(PAGES_SCHEMA, [])
    assert filter_urls(pages_df, host_reputation(pages_df)).collect() == []
