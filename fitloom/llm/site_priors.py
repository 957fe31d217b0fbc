"""Document quality priors by host and path, estimated with hierarchical empirical Bayes.

Paths are nested within hosts, and hosts within the corpus. At both levels, a site's rate of good documents has a beta
prior centered on the parent level. The prior strength, a pseudo-count of documents, is estimated from the between-site
variance in excess of sampling noise. Small sites shrink toward their parent; large sites stay near their observed rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from fitloom.llm.joins import salted_join
from fitloom.workspace import materialize

# Bounds on the prior strength. The upper bound is used when the between-site variance is zero.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9


def url_host(url: Column) -> Column:
    """Extract the lowercased host without a leading ``www.``, or null if the URL is invalid."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory of the URL path: empty for a top-level page, or null if the URL is invalid."""
    return regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]+)/", 1)


def with_site_priors(docs: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to a materialized DataFrame of ``doc_id, host, path, outcome``.

    ``outcome`` must be between 0 and 1, ``host`` and ``path`` must be non-null, and each path must belong to one host.
    ``host_prior`` is the host's posterior rate given its other paths, and ``path_prior`` updates it with the path's
    other documents. These leave-one-out estimates avoid double counting and leakage of a document's own outcome. Both
    are strictly between 0 and 1.
    """
    n, total = col("n"), col("total")
    sum_exprs = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    doc_stats = docs.select(
        "host", "path", lit(1.0).alias("n"), col("outcome").alias("total")
    )
    path_stats = materialize(
        doc_stats.groupBy("host", "path").agg(
            *sum_exprs, F.sum(total * total).alias("doc_squares")
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            *sum_exprs,
            count("*").alias("n_paths"),
            F.sum("doc_squares").alias("doc_squares"),
            F.sum(total * total / n).alias("path_squares"),
            F.sum(n * n).alias("path_pairs"),
        )
    )
    corpus_rate, host_strength, path_strength = _estimate_hyperparameters(host_stats)

    host_lookup = host_stats.select(
        "host", n.alias("host_n"), total.alias("host_total")
    )
    host_prior = (host_strength * corpus_rate + col("host_total") - total) / (
        host_strength + col("host_n") - n
    )
    path_lookup = salted_join(path_stats, host_lookup, "host", "path").select(
        "path", n, total, host_prior.alias("host_prior")
    )
    other_docs_total = greatest(total - col("outcome"), lit(0.0))
    path_prior = (path_strength * col("host_prior") + other_docs_total) / (
        path_strength + n - 1
    )
    clipped_prior = least(greatest(path_prior, lit(1e-12)), lit(1 - 1e-12))
    return (
        salted_join(docs, path_lookup, "path", "doc_id")
        .withColumn("path_prior", clipped_prior)
        .drop("n", "total")
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus rate and the host and path prior strengths by the method of moments (nested ANOVA)."""
    n, total = col("n"), col("total")
    sums = host_stats.agg(
        count("*").alias("n_hosts"),
        *(
            F.sum(name).alias(name)
            for name in (
                "n",
                "total",
                "n_paths",
                "doc_squares",
                "path_squares",
                "path_pairs",
            )
        ),
        F.sum(total * total / n).alias("host_squares"),
        F.sum(n * n).alias("host_pairs"),
        F.sum(col("path_pairs") / n).alias("path_sizes"),
    ).first()
    if not sums.n_hosts:
        return 0.5, _MAX_STRENGTH, _MAX_STRENGTH

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(0.0, sum_squares / weight) if weight > 0.5 else 0.0

    def estimate_strength(within_var: float, between_var: float) -> float:
        return (
            min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)
            if between_var
            else _MAX_STRENGTH
        )

    doc_var = estimate_variance(
        sums.doc_squares - sums.path_squares, sums.n - sums.n_paths
    )
    noise = (sums.n_paths - sums.n_hosts) * doc_var
    path_var = estimate_variance(
        sums.path_squares - sums.host_squares - noise, sums.n - sums.path_sizes
    )
    noise = (sums.n_hosts - 1) * doc_var + (
        sums.path_sizes - sums.path_pairs / sums.n
    ) * path_var
    host_var = estimate_variance(
        sums.host_squares - sums.total**2 / sums.n - noise,
        sums.n - sums.host_pairs / sums.n,
    )
    return (
        (sums.total + 0.5) / (sums.n + 1),
        estimate_strength(doc_var + path_var, host_var),
        estimate_strength(doc_var, path_var),
    )
