"""Score document quality from its text and from other documents on the same host and path.

A classifier trained on simple text statistics assigns each document a probability. These are
smoothed with a hierarchical model: path means vary around their host's mean, and host means around
the corpus mean. The variances are estimated from the corpus itself, using the moment estimators of
hierarchical credibility, and control how far a site with few documents shrinks towards its parent.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekbeat.llm.corpus import majority_labels, whole_text
from weekbeat.operators.joins import join_lookup
from weekbeat.workspace import materialize

_COUNT_PATTERNS = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "symbols": r"""[^\p{L}\p{M}\p{N}\s.,;:'"?()-]""",
    "line_ends": r"""(?m)[.!?"]$""",
}
_FEATURE_EXPRESSIONS = (
    "ln(1 + size(words))",
    "greatest(0, ln(50 / (1 + size(words))))",
    "ln((1 + characters) / (1 + size(words)))",
    "ln(2 + size(array_distinct(words))) / ln(2 + size(words))",
    "(1 + size(array_distinct(lines))) / (1 + size(lines))",
    "(1 + line_ends) / (1 + size(lines))",
    "sqrt(capitals / (1 + characters))",
    "sqrt(digits / (1 + characters))",
    "sqrt(symbols / (1 + characters))",
    "symbols / (1 + characters)",
)
_L2_PENALTY = 1e-3
_MIN_PROBABILITY = 1e-6


def url_host(url: Column) -> Column:
    """Extract the lowercased host of a URL without ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Extract the first directory in a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame, labels: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Fit a classifier on the ``quality`` labels, score documents and ``smooth_scores_by_site``.

    Unless the labels contain both classes, every document gets the smoothed positive rate.
    """
    text = whole_text()
    text_stats = documents.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        F.length(text).alias("characters"),
        F.array_remove(F.split(text, r"\s+"), "").alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        *(
            F.regexp_count(text, F.lit(pattern)).alias(name)
            for name, pattern in _COUNT_PATTERNS.items()
        ),
    )
    features = F.array(*map(F.expr, _FEATURE_EXPRESSIONS)).alias("features")
    features_df = materialize(text_stats.select("doc_id", "host", "path", features))
    text_score = _fit_classifier(
        features_df.join(majority_labels(labels, "quality"), "doc_id")
    )
    return smooth_scores_by_site(features_df.withColumn("text_score", text_score))


def smooth_scores_by_site(scores: DataFrame) -> DataFrame:
    """Smooth ``text_score`` by site for rows with a ``doc_id``, ``host`` and ``path``.

    ``host_score`` is estimated from the host's other paths, and ``path_score`` updates it with the
    path's other documents, so no evidence is counted twice. ``score`` uses that as its prior in
    place of the corpus mean, and ``predicted`` is 1 when ``score >= 0.5``. A null path is treated
    like any other path; a document without a host keeps its ``text_score``.
    """
    scores = scores.select("doc_id", "host", "path", "text_score")
    moments = (
        "count(*) AS weight",
        "avg(text_score) AS mean",
        "var_pop(text_score) AS variance",
    )
    path_stats = (
        scores.filter("host IS NOT NULL")
        .groupBy("host", "path")
        .agg(*map(F.expr, moments))
    )
    path_stats = materialize(path_stats)
    global_mean, noise_variance = path_stats.selectExpr(
        "nvl(sum(weight * mean) / sum(weight), 0.5D)",
        "greatest(try_divide(sum(weight * variance), sum(weight - 1)), 1e-9)",
    ).first()

    # A path's effective weight saturates as it grows, which limits its influence on the host.
    path_variance_ratio = _estimate_variance_ratio(path_stats, ["host"], noise_variance)
    path_stats = path_stats.withColumn(
        "say", F.expr(f"weight / (1 + weight * {path_variance_ratio!r}D)")
    )
    host_stats = path_stats.groupBy("host").agg(
        F.expr("sum(say) all_say"), F.expr("sum(say * mean) said")
    )
    host_variance_ratio = _estimate_variance_ratio(
        host_stats.selectExpr("all_say AS weight", "said / all_say mean"),
        [],
        noise_variance,
    )

    host_score = _posterior_mean(
        "said - say * mean", "all_say - say", F.lit(global_mean), host_variance_ratio
    )
    site_stats = join_lookup(path_stats, host_stats, ["host"]).withColumn(
        "host_score", host_score
    )
    site_stats = site_stats.select("host", "path", "weight", "mean", "host_score")
    enriched = join_lookup(scores, site_stats, ["host", "path"], "left").fillna(
        {"host_score": global_mean}
    )

    leave_one_out = ("weight * mean - text_score", "weight - 1")
    path_score = F.coalesce(
        _posterior_mean(*leave_one_out, F.col("host_score"), path_variance_ratio),
        F.lit(global_mean),
    )
    enriched = enriched.select(
        *scores.columns, "host_score", path_score.alias("path_score")
    )
    log_odds = (
        _logit(F.col("text_score"))
        + _logit(F.col("path_score"))
        - _logit(F.lit(global_mean))
    )
    prediction_exprs = ("doc_id", "score", "int(score >= 0.5) AS predicted")
    return enriched.withColumn("score", _sigmoid(log_odds)).selectExpr(
        *prediction_exprs, *enriched.columns[1:]
    )


def _fit_classifier(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return P(label = 1) as an expression over ``features``."""
    train_df = materialize(train_df.select("features", "label"))
    total_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    vectors = train_df.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(vectors)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return _sigmoid(sum(terms, F.lit(model.intercept)))


def _estimate_variance_ratio(
    group_stats: DataFrame, parent_cols: Sequence[str], noise_variance: float
) -> float:
    """Estimate the between-group variance within parents, as a multiple of ``noise_variance``."""
    parent_stats = group_stats.groupBy(*parent_cols).agg(
        F.expr(
            "sum(weight * mean * mean) - pow(sum(weight * mean), 2) / sum(weight) AS scatter"
        ),
        F.expr("sum(weight) - sum(pow(weight, 2)) / sum(weight) AS exposure"),
        F.expr("count(*) - 1 AS freedom"),
    )
    excess_variation = F.sum(F.col("scatter") / noise_variance - F.col("freedom"))
    variance_ratio = F.greatest(
        F.try_divide(excess_variation, F.sum("exposure")), F.lit(0.0)
    )
    return parent_stats.filter("freedom > 0").agg(variance_ratio).first()[0]


def _posterior_mean(
    weighted_sum: str, weight: str, prior: Column, variance_ratio: float
) -> Column:
    """Return the posterior mean given the weighted sum and total weight of the observations."""
    return (prior + variance_ratio * F.expr(weighted_sum)) / (
        1 + variance_ratio * F.expr(weight)
    )


def _logit(probability: Column) -> Column:
    epsilon = F.lit(_MIN_PROBABILITY)
    return F.ln(F.greatest(probability, epsilon) / F.greatest(1 - probability, epsilon))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
