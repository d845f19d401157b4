"""Test quality scoring on held-out labels, and score smoothing on sites with known true means."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import read_texts
from tests.support.compare import assert_rows
from weekbeat.llm.corpus import read_labels
from weekbeat.llm.quality import (
    smooth_scores_by_site,
    score_quality,
    url_host,
    url_section,
)
from weekbeat.llm.queries import quality_scores


@pytest.fixture
def pooled(spark):
    """Return a function that smooths (host, path, text_score) rows by site, preserving order."""

    def smooth_scores(rows: list[tuple]) -> pd.DataFrame:
        indexed = [(doc_id, *row) for doc_id, row in enumerate(rows)]
        schema = "doc_id long, host string, path string, text_score double"
        return (
            smooth_scores_by_site(spark.createDataFrame(indexed, schema))
            .orderBy("doc_id")
            .toPandas()
        )

    return smooth_scores


def test_every_row_gets_a_probability(spark, corpus_dir):
    scores = quality_scores(spark, corpus_dir)

    is_valid = "score BETWEEN 0 AND 1 AND predicted = int(score >= 0.5) AND held_out IS NOT NULL"
    expected = [(doc_id, True) for doc_id, _ in read_texts(corpus_dir)]
    assert_rows(scores.selectExpr("doc_id", is_valid), expected)


def test_predicts_held_out_labels(spark, sample_dir):
    held_out = quality_scores(spark, sample_dir).where("held_out")

    labeled = held_out.join(read_labels(spark, sample_dir), "doc_id")

    pass_rate_by_label = dict(labeled.groupBy("quality").avg("predicted").collect())
    assert pass_rate_by_label[0] < 0.1 and pass_rate_by_label[1] > 0.97


def test_borderline_score_shrinks_toward_site_mean_by_sample_size(pooled):
    def make_site_rows(host: str, path: str, n_good: int, n_bad: int) -> list[tuple]:
        return [(host, path, 0.9)] * n_good + [(host, path, 0.1)] * n_bad

    sites = [
        ("good", "a"),
        ("good", "new"),
        (None, None),
        ("tiny", "a"),
        ("spam", "new"),
    ]
    rows = [(*site, 0.5) for site in [*sites, ("good", "ads"), ("unseen", "a")]]
    for path in "abcd":
        rows += make_site_rows("good", path, 45, 5) + make_site_rows(
            "spam", path, 5, 45
        )
    rows += make_site_rows("good", "ads", 2, 48) + make_site_rows("tiny", "a", 0, 1)

    *site_scores, bad_path_score, unseen_host_score = pooled(rows).score[:7]

    assert site_scores == sorted(site_scores, reverse=True)
    assert site_scores[0] > 0.8 and bad_path_score < 0.25
    assert [site_scores[2], unseen_host_score] == pytest.approx([0.5, 0.5])


def test_shrinkage_estimates_have_lower_mse_than_raw_means(pooled):
    rng = np.random.default_rng(0)
    rows = []
    true_means = []
    for host, host_mean in enumerate(rng.normal(0.5, 0.06, 150)):
        for path, mean in enumerate(rng.normal(host_mean, 0.03, 5)):
            for value in rng.normal(mean, 0.1, rng.integers(2, 8)).clip(0, 1).tolist():
                rows.append((str(host), str(path), value))
                true_means.append(mean)

    result = pooled(rows)

    def leave_one_out_mse(*group_cols: str) -> float:
        scores = result.groupby(list(group_cols)).text_score
        loo_means = (scores.transform("sum") - result.text_score) / (
            scores.transform("size") - 1
        )
        return ((loo_means - true_means) ** 2).mean()

    baseline = min(
        leave_one_out_mse("host"), leave_one_out_mse("host", "path"), np.var(true_means)
    )
    assert ((result.path_score - true_means) ** 2).mean() < 0.95 * baseline


def test_smoothing_is_negligible_when_sites_differ_only_by_noise(pooled):
    values = np.random.default_rng(0).uniform(size=3000).tolist()

    result = pooled(
        [(str(n % 30), str(n % 7), value) for n, value in enumerate(values)]
    )

    assert (result.score - result.text_score).abs().max() < 0.03


def test_parses_urls_and_returns_constant_score_for_single_class_labels(
    spark, documents_of
):
    urls = [
        "https://WWW.Example.test/news/1?x=/y/",
        "http://example.test/top.html",
        "no url",
        None,
    ]
    documents = documents_of(
        (doc_id, "text", None, url) for doc_id, url in enumerate(urls)
    )
    labels = spark.sql("SELECT 0 AS doc_id, 1 AS quality")
    url = F.col("source")

    scores = score_quality(documents, labels, url_host(url), url_section(url))

    sites = [("example.test", "news"), ("example.test", ""), (None, None), (None, None)]
    assert_rows(
        scores.select("host", "path", "score"), [(*site, 2 / 3) for site in sites]
    )
