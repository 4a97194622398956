"""Filter URLs by rules and by an empirical-Bayes reputation of their host, with built-in functions only.

A host's rate of bad pages has a beta prior around the rate of its registered domain, the domain's around that of its
suffix, and the suffix's around the rate of all pages. The strength of each prior is estimated from how much the
labelled rates at that level vary beyond binomial noise. A host with few labels, or none, therefore inherits its
reputation, and one with many earns its own.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.expressions import unwrap_row, url_host, url_path, wrap_row
from attrsync.operators.joins import lookup
from attrsync.sources.scratch import materialize_to_parquet

# Common public suffixes of more than one label. Pass the whole public suffix list where it is at hand.
MULTI_LABEL_SUFFIXES = frozenset(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.jp ne.jp co.kr com.cn co.in com.br com.mx com.ar "
    "com.tr co.za github.io blogspot.com".split()
)

# Each level of the hierarchy with the one above it.
_PARENT_LEVELS = {"suffix": "world", "domain": "suffix", "site": "domain"}
_MAX_SUFFIX_LABELS = 5
# In labelled pages: the strength of a prior that the labels say nothing about, and the limits of an estimated one.
_DEFAULT_STRENGTH = 10.0
_WEAKEST = 1.0
_STRONGEST = 200.0


@dataclass(frozen=True)
class UrlRule:
    """Gives ``verdict`` to the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule can allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add to each row the ``host`` and ``path`` of its ``url``, ``rule``, ``verdict`` and the host's reputation.

    The longest fitting rule decides; of equally long ones, that with the longer host, then the one that blocks.
    Without a rule, a page is blocked if ``bad_rate_bound`` (see ``host_reputation``) exceeds ``max_bad_rate``.

    A URL that is null or lacks ``://`` has an empty host and path, and the empty host has a reputation like any
    other. Repeated rows get the same verdict, an empty table stays empty, and the added columns replace any of the
    same name.
    """
    reputation = compute_host_reputation(pages, outcomes, confidence, suffixes)
    parsed = pages.select(
        wrap_row(), url_host("url").alias("host"), url_path("url").alias("path")
    )
    by_priority = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )

    def of_best_rule(field: str, otherwise: Column) -> Column:
        fitting = (
            F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, field))
            for rule in by_priority
        )
        return F.coalesce(*fitting, otherwise)

    added = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": of_best_rule("name", F.lit(None).cast("string")),
        "verdict": of_best_rule(
            "verdict",
            F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow"),
        ),
        **{name: F.col(name) for name in reputation.drop("host").columns},
    }
    return unwrap_row(
        lookup(parsed, materialize_to_parquet(reputation, "reputation"), ["host"]),
        added,
    )


def compute_host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """One row for each ``host`` of ``pages`` (``url``) or ``outcomes`` (``url``, ``bad``).

    ``n_labelled`` counts its outcomes, of which null ones are left out. ``bad_rate`` is the posterior mean, and the
    true rate exceeds ``bad_rate_bound`` with a posterior probability of ``confidence``. Hosts that differ only in
    user, port or a final dot share their outcomes. IP addresses stand alone under one suffix.
    """
    seen = pages.select("url").unionByName(
        outcomes.select("url", "bad"), allowMissingColumns=True
    )
    counted = seen.groupBy(url_host("url").alias("host")).agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("bad")
    )
    lineage = hosts = materialize_to_parquet(
        _with_host_hierarchy(counted, suffixes), "hosts"
    )
    for level in ("world", *_PARENT_LEVELS):
        totals = hosts.groupBy(level).agg(
            F.sum("n").alias(f"{level}_n"), F.sum("bad").alias(f"{level}_bad")
        )
        lineage = lookup(lineage, totals, [level])
    lineage = materialize_to_parquet(lineage, "hosts")

    # Going down, each level is told only of the pages outside the branch that is followed, so none counts twice.
    def outside(level: str, count: str) -> Column:
        return F.col(f"{_PARENT_LEVELS[level]}_{count}") - F.col(f"{level}_{count}")

    mean, strength = F.lit(0.5), 1.0
    for level in _PARENT_LEVELS:
        mean = (strength * mean + outside(level, "bad")) / (
            strength + outside(level, "n")
        )
        strength = _estimate_prior_strength(lineage, level)
    bad = strength * mean + F.col("site_bad")
    good = strength + F.col("site_n") - bad
    return lineage.select(
        "host",
        F.col("site_n").alias("n_labelled"),
        (bad / (bad + good)).alias("bad_rate"),
        beta_lower_bound(bad + 0.5, good + 0.5, confidence).alias("bad_rate_bound"),
    )


def _with_host_hierarchy(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add each host's ``site``, registered ``domain``, public ``suffix`` and the one ``world`` above them."""
    sites = hosts.withColumn(
        "site",
        F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", ""),
    )
    address = F.col("site").rlike(r"\A([\d.]+|\[.*\])\z")

    def ending(extra: int) -> Column:
        listed = (
            F.when(
                F.substring_index("site", ".", -labels).isin(known),
                F.substring_index("site", ".", -labels - extra),
            )
            for labels in range(_MAX_SUFFIX_LABELS, 1, -1)
            if (
                known := sorted(
                    suffix for suffix in suffixes if suffix.count(".") == labels - 1
                )
            )
        )
        return F.coalesce(*listed, F.substring_index("site", ".", -1 - extra))

    domain = F.when(address, F.col("site")).otherwise(ending(1))
    suffix = F.when(address, "[]").otherwise(ending(0))
    return sites.withColumns({"domain": domain, "suffix": suffix, "world": F.lit("")})


def _estimate_prior_strength(lineage: DataFrame, level: str) -> float:
    """The beta prior's weight at one level, by the method of moments.

    Within a parent, the chi-square statistic of its children exceeds its degrees of freedom in proportion to the
    correlation between two pages of one child, and that correlation is ``1 / (1 + strength)``.
    """
    parent = _PARENT_LEVELS[level]
    n, bad, all_n, all_bad = (
        F.col(f"{name}_{count}") for name in (level, parent) for count in ("n", "bad")
    )
    informative = (n > 0) & (all_bad > 0) & (all_bad < all_n)
    children = (
        lineage.select(level, n, bad, all_n, all_bad).filter(informative).distinct()
    )
    rate, freedom = all_bad / all_n, 1 - n / all_n
    chi_square = (bad - n * rate) ** 2 / (n * rate * (1 - rate))
    excess, scale = children.agg(
        F.sum(chi_square - freedom), F.sum((n - 1) * freedom)
    ).first()
    if not scale:
        return _DEFAULT_STRENGTH
    return (
        round(min(max(scale / excess - 1, _WEAKEST), _STRONGEST), 6)
        if excess > 0
        else _STRONGEST
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """The value that a beta variable exceeds with probability ``confidence``, by Paulson's cube-root approximation."""
    z = NormalDist().inv_cdf(confidence)
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = F.sqrt(
        F.greatest((1 - a) ** 2 * b + (1 - b) ** 2 * a - z * z * a * b, F.lit(0.0))
    )
    ratio = (
        F.greatest(
            ((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * spread), F.lit(0.0)
        )
        ** 3
    )
    return 1 - beta / (alpha * ratio + beta)
