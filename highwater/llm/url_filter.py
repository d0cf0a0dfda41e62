"""URL filtering by allow/block rules and host reputation, using only DataFrame operations."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from highwater.functions.sql import (
    aggregate,
    case_when,
    number,
    text,
    texts,
    with_columns,
)
from highwater.llm.tables import pack_rows, unpack_rows
from highwater.operators.joins import salted_join
from highwater.runtime import ScratchStorage, durable

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "ac.jp",
    "ac.uk",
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
    "com.tw",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
    "blogspot.com",
    "github.io",
)

# Bounds on the prior strength, as a pseudo-count of labelled pages, and the default when it cannot be estimated.
_MIN_STRENGTH = 1.0
_MAX_STRENGTH = 1000.0
_DEFAULT_STRENGTH = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("A verdict is either allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, lowercasing ASCII only; empty if absent."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query and fragment; empty if the URL has no host part."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def classify_urls(
    pages_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` to rows with a `url`.

    The longest matching rule applies, with ties broken by list order. If no rule matches, a page is
    blocked when its host's bad-page rate exceeds `max_bad_rate` at the given `confidence`, as
    estimated from `labels_df` (url, bad); see `host_reputation`.

    A null URL or one without `://` has an empty host and path, matches no rule, and uses the
    reputation of the empty host. With no labels, the default thresholds block no hosts. Duplicate
    rows get identical results. Other columns pass through unless their names collide with these six.
    """
    packed_df = pack_rows(
        pages_df, url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputation_df = host_reputation(
        packed_df.select("host"), labels_df, confidence, multi_label_suffixes
    )
    scored_df = salted_join(
        packed_df,
        reputation_df.select("host", "bad_rate", "bad_rate_bound"),
        "host",
        "string(row)",
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    reputation_verdict = (
        f"IF(bad_rate_bound > {number(max_bad_rate)}, 'block', 'allow')"
    )
    result_exprs = {
        "host": "host",
        "path": "path",
        "rule": case_when(
            ((_rule_condition(rule), text(rule.name)) for rule in sorted_rules),
            "string(NULL)",
        ),
        "verdict": case_when(
            ((_rule_condition(rule), text(rule.verdict)) for rule in sorted_rules),
            reputation_verdict,
        ),
        "bad_rate": "bad_rate",
        "bad_rate_bound": "bad_rate_bound",
    }
    return unpack_rows(
        scored_df,
        {name: F.expr(expression) for name, expression in result_exprs.items()},
    )


def host_reputation(
    hosts_df: DataFrame,
    labels_df: DataFrame,
    confidence: float = 0.95,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior bad-page rate and its lower bound for each host in `hosts_df` or `labels_df`.

    Uses hierarchical shrinkage: hosts towards their registered domain, domains towards their suffix,
    and suffixes towards the global rate. Each beta prior is centred on the rate of the parent's
    *other* pages to avoid double counting, and its strength is estimated from the variance between
    siblings. A host without labels falls back to its prior. Rows with a null `bad` count as unlabelled.
    """
    host_labels_df = labels_df.select(
        url_host("url").alias("host"), F.col("bad").cast("boolean").alias("bad")
    )
    all_hosts_df = host_labels_df.unionByName(
        hosts_df.select("host"), allowMissingColumns=True
    )
    with ScratchStorage() as scratch:
        host_counts_df = aggregate(
            all_hosts_df,
            ["host"],
            {"host_pages": "count(bad)", "host_bad": "count_if(bad)"},
        )
        host_counts_df = scratch.keep(
            _with_domain_and_suffix(host_counts_df, multi_label_suffixes)
        )
        domain_counts_df = scratch.keep(
            _roll_up_counts(host_counts_df, "host", "domain", "suffix")
        )
        suffix_counts_df = scratch.keep(
            _roll_up_counts(domain_counts_df, "domain", "suffix")
        )
        total_pages, total_bad = suffix_counts_df.selectExpr(
            "coalesce(sum(suffix_pages), 0)", "coalesce(sum(suffix_bad), 0)"
        ).first()
        suffix_stats_df = with_columns(
            suffix_counts_df,
            {"web_pages": f"{total_pages}L", "web_bad": f"{total_bad}L"},
        )
        domain_stats_df = scratch.keep(
            salted_join(domain_counts_df, suffix_stats_df, "suffix", "domain")
        )
        host_stats_df = scratch.keep(
            salted_join(
                host_counts_df.drop("suffix"), domain_stats_df, "domain", "host"
            )
        )

        prior = "(web_bad - suffix_bad + 0.5D) / (web_pages - suffix_pages + 1)"
        levels = [
            (suffix_stats_df, "web", "suffix", "domain"),
            (domain_stats_df, "suffix", "domain", "host"),
        ]
        for stats_df, parent, level, child in levels:
            strength = number(_estimate_prior_strength(stats_df, level, parent))
            prior = f"({level}_bad - {child}_bad + {strength} * {prior}) / ({level}_pages - {child}_pages + {strength})"
        strength = number(_estimate_prior_strength(host_stats_df, "host", "domain"))
        beta_params = {
            "alpha": f"host_bad + {strength} * {prior}",
            "weight": f"host_pages + {strength}",
        }
        rate_exprs = {
            "bad_rate": "alpha / weight",
            "bad_rate_bound": _beta_lower_bound(
                "(alpha / weight)", "weight", confidence
            ),
        }
        posterior_df = with_columns(
            with_columns(host_stats_df, beta_params), rate_exprs
        )
        return durable(
            posterior_df.select(
                "host", "domain", "suffix", "host_pages", "host_bad", *rate_exprs
            )
        )


def _rule_condition(rule: UrlRule) -> str:
    host = rule.host.lower()
    return f"(host = {text(host)} OR endswith(host, {text('.' + host)})) AND startswith(path, {text(rule.path)})"


def _with_domain_and_suffix(
    hosts_df: DataFrame, multi_label_suffixes: Sequence[str]
) -> DataFrame:
    """Add the registered `domain` and public `suffix`, ignoring user info and port. An IP address is its own domain."""
    hostnames_df = hosts_df.withColumn(
        "name", F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    )
    is_ip_address = "name RLIKE " + text(r"^[\d.]*$|^\[")
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}, reverse=True
    )
    suffix_cases = [
        (
            f"array_contains({texts(multi_label_suffixes)}, substring_index(name, '.', -{n}))",
            str(n),
        )
        for n in label_counts
    ]
    num_suffix_labels = case_when(suffix_cases, "1")
    ancestor_exprs = {
        "domain": f"IF({is_ip_address}, name, substring_index(name, '.', -1 - {num_suffix_labels}))",
        "suffix": f"IF({is_ip_address}, '', substring_index(name, '.', -{num_suffix_labels}))",
    }
    return with_columns(hostnames_df, ancestor_exprs, drop=["name"])


def _roll_up_counts(
    df: DataFrame, child: str, level: str, *ancestors: str
) -> DataFrame:
    sums = {
        f"{level}_{metric}": f"sum({child}_{metric})" for metric in ("pages", "bad")
    }
    return aggregate(df, [level], sums | {name: f"min({name})" for name in ancestors})


def _estimate_prior_strength(df: DataFrame, level: str, parent: str) -> float:
    """Estimate the beta-binomial's alpha + beta for one level by the method of moments.

    Pearson's chi-squared statistic for groups against their parent's rate exceeds its degrees of
    freedom by an amount that grows with the intraclass correlation, 1 / (alpha + beta + 1).
    """
    pages_col = f"{level}_pages"
    parent_rate = f"try_divide({parent}_bad, {parent}_pages)"
    dof = f"(1 - {pages_col} / {parent}_pages)"
    informative_df = df.filter(
        f"{pages_col} > 0 AND {parent}_bad > 0 AND {parent}_bad < {parent}_pages"
    )
    excess, scale = informative_df.selectExpr(
        f"sum(pow({level}_bad - {pages_col} * {parent_rate}, 2) / ({pages_col} * {parent_rate} * (1 - {parent_rate})) - {dof})",
        f"sum(({pages_col} - 1) * {dof})",
    ).first()
    if not scale:
        return _DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, _MIN_STRENGTH), _MAX_STRENGTH)
        if excess > 0
        else _MAX_STRENGTH
    )


def _beta_lower_bound(mean: str, weight: str, confidence: float) -> str:
    """Build SQL for the Wilson approximation to a beta distribution's lower quantile. `weight` is alpha + beta."""
    z = number(NormalDist().inv_cdf(confidence))
    margin = f"{z} * sqrt({weight} * {mean} * (1 - {mean}) + {z} * {z} / 4)"
    return f"greatest(({weight} * {mean} + {z} * {z} / 2 - {margin}) / ({weight} + {z} * {z}), 0D)"
