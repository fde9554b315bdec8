"""Allow or block URLs using explicit rules and host reputation.

Bad-page rates use hierarchical beta priors: a host's prior is centred on the rate of its registered
domain, a domain's on that of its suffix, and a suffix's on that of the whole corpus. Each level's
prior strength is estimated from the variance between its members. Hosts with few labelled pages
shrink towards their domain's rate, while hosts with many are scored mostly on their own data.
Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.joins import broadcast_if_small
from railtally.sources.scratch import materialize_as_parquet, generate_unique_name

ALLOW, BLOCK = "allow", "block"
# Common two-label public suffixes. Pass the Public Suffix List for full coverage.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "site")
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, matching `path` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Reputation:
    """A fitted model with a posterior table (`name`, `mean`, `weight`) and prior strength per level."""

    overall_mean: float
    posteriors: dict[str, DataFrame]
    strengths: dict[str, float]
    suffixes: Sequence[str]


def extract_host(url: str) -> Column:
    """Extract the host after the first "://", up to "/", "?" or "#", lowercasing only A-Z.

    Return an empty string if the URL has no host.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: str) -> Column:
    """Extract the path after the host, up to "?" or "#", or an empty string if "://" is missing."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fit_reputation(
    labelled_pages: DataFrame,
    url: str = "url",
    bad: str = "bad",
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> Reputation:
    """Fit the model on every page with a host and a non-null label. Rows are not deduplicated.

    At each level, a member's prior excludes its own pages to avoid double counting.
    """
    pages = labelled_pages.select(
        extract_host(url).alias("host"), F.col(bad).cast("boolean").alias("bad")
    )
    host_counts = materialize_as_parquet(
        pages.filter(F.col("bad").isNotNull() & (F.col("host") != ""))
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.count_if("bad").alias("bad"))
        .withColumns(
            {"corpus": F.lit(""), "lineage": _parse_host_hierarchy("host", suffixes)}
        )
        .select("corpus", "lineage.*", "pages", "bad")
    )
    total_pages, total_bad = (
        count or 0 for count in host_counts.agg(F.sum("pages"), F.sum("bad")).first()
    )
    overall_mean = (total_bad + 1) / (total_pages + 2)
    parent_posterior = host_counts.select(
        "corpus", F.lit(overall_mean), F.lit(total_pages + 2.0)
    ).limit(1)

    posteriors, strengths = {}, {}
    for parent, level in zip(("corpus", *_LEVELS), _LEVELS):
        leave_one_out_bad = F.col("parent_mean") * F.col("parent_weight") - F.col("bad")
        level_stats = (
            host_counts.groupBy(parent, level)
            .agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
            .join(
                broadcast_if_small(
                    parent_posterior.toDF(parent, "parent_mean", "parent_weight")
                ),
                parent,
            )
            .withColumn(
                "prior", leave_one_out_bad / (F.col("parent_weight") - F.col("pages"))
            )
        )
        strengths[level] = strength = _estimate_prior_strength(level_stats)
        weight = F.col("pages") + strength
        mean = (F.col("bad") + strength * F.col("prior")) / weight
        parent_posterior = materialize_as_parquet(
            level_stats.select(level, mean, weight).toDF("name", "mean", "weight")
        )
        posteriors[level] = parent_posterior
    return Reputation(overall_mean, posteriors, strengths, suffixes)


def classify_urls(
    pages: DataFrame,
    reputation: Reputation,
    rules: Sequence[Rule] = (),
    url: str = "url",
    max_bad_share: float = 0.5,
    z_score: float = 1.645,
) -> DataFrame:
    """Add each URL's `host`, `path`, matching `rule`, `bad_share`, `bad_share_bound` and `verdict`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a
    page is blocked when its host's posterior bad-page rate, minus `z_score` standard deviations,
    exceeds `max_bad_share`. Unknown hosts fall back to the domain, suffix or corpus rate. The same
    applies to URLs that are null or lack "://", whose host and path are empty. All rows are
    preserved, including duplicates; existing columns with the output names are overwritten.
    """
    hierarchy_col = generate_unique_name()
    posterior_cols = {level: generate_unique_name() for level in _LEVELS}
    enriched = pages.withColumns({"host": extract_host(url), "path": path_of(url)})
    enriched = enriched.withColumn(
        hierarchy_col, _parse_host_hierarchy("host", reputation.suffixes)
    )
    for level, name in posterior_cols.items():
        posterior = broadcast_if_small(
            reputation.posteriors[level].select(F.struct("*").alias(name))
        )
        enriched = enriched.join(
            posterior, F.col(hierarchy_col)[level] == F.col(name)["name"], "left"
        )

    means = (F.col(name)["mean"] for name in reversed(posterior_cols.values()))
    mean = F.coalesce(*means, F.lit(reputation.overall_mean))
    weight = F.coalesce(
        F.col(posterior_cols["site"])["weight"], F.lit(reputation.strengths["site"])
    )
    lower_bound = F.greatest(
        mean - z_score * F.sqrt(mean * (1 - mean) / (weight + 1)), F.lit(0.0)
    )
    rule = _match_rule(rules)
    reputation_verdict = F.when(lower_bound > max_bad_share, BLOCK).otherwise(ALLOW)
    output_cols = {
        "rule": rule["name"],
        "bad_share": mean,
        "bad_share_bound": lower_bound,
        "verdict": F.coalesce(rule["verdict"], reputation_verdict),
    }
    return enriched.withColumns(output_cols).drop(
        hierarchy_col, *posterior_cols.values()
    )


def _parse_host_hierarchy(host: str, suffixes: Sequence[str]) -> Column:
    """Parse a host into `suffix`, registered `domain` and `site` (no user, port or trailing dot)."""
    site = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = F.substring_index(site, ".", -n_labels).isin(*suffixes)
        n_suffix_labels = F.when(is_listed, n_labels).otherwise(n_suffix_labels)

    def get_last_labels(n_labels: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -n_labels)

    is_ip_address = site.rlike(r"^(\[.*\]|[\d.]+)$")
    return F.struct(
        F.when(is_ip_address, "")
        .otherwise(get_last_labels(n_suffix_labels))
        .alias("suffix"),
        F.when(is_ip_address, site)
        .otherwise(get_last_labels(n_suffix_labels + 1))
        .alias("domain"),
        site.alias("site"),
    )


def _estimate_prior_strength(level_stats: DataFrame) -> float:
    """Estimate alpha + beta from binomial overdispersion using the method of moments."""
    n_pages, prior = F.col("pages"), F.col("prior")
    binomial_variance = prior * (1 - prior)
    excess_variance = (
        n_pages * F.pow(F.col("bad") / n_pages - prior, 2) - binomial_variance
    )
    (correlation,) = level_stats.agg(
        F.try_divide(F.sum(excess_variance), F.sum((n_pages - 1) * binomial_variance))
    ).first()
    if correlation is None:
        return _WEAKEST_PRIOR
    return max(_WEAKEST_PRIOR, 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1)


def _match_rule(rules: Sequence[Rule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    ):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            host_matches & F.col("path").startswith(rule.path), rule_struct
        )
    return matched_rule
