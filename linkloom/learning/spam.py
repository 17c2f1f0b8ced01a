"""Detect link spam from a page's link structure and the labels of neighbouring pages."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.learning.fitting import MAX_FITTING_STEPS, warn_not_converged
from linkloom.operators.arcs import Arcs
from linkloom.operators.indexing import IndexedGraph, index_graph
from linkloom.plans.scratch import materialize, materialize_with_metrics, scoped

REGULARIZATION = 0.01


@scoped
def spam_scores(
    edges: DataFrame,
    reviews: DataFrame,
    tolerance: float = 1e-5,
    max_steps: int = MAX_FITTING_STEPS,
) -> DataFrame:
    """Fit a logistic regression and return ``(page, spam_score)`` for every page, with scores from 0 to 1.

    Each reviewed page has the same sample weight, which is split between its labels if they conflict.
    Training stops when the loss changes by less than ``tolerance``, or with a warning at ``max_steps``.
    """
    graph = index_graph(edges)
    labels = reviews.groupBy("page").agg(
        F.avg(F.col("is_spam").cast("double")).alias("spam")
    )
    pages, metrics = materialize_with_metrics(
        graph.pages.join(labels, "page", "left"), prior=F.avg("spam")
    )
    prior = 0.5 if metrics["prior"] is None else metrics["prior"]
    if metrics["prior"] in (None, 0.0, 1.0):
        # Training requires examples of both classes, so fall back to the prior.
        return pages.select("page", F.lit(prior).alias("spam_score"))

    features = materialize(build_link_features(graph, pages, prior))
    feature_cols = [
        column for column in features.columns if column not in ("page", "spam")
    ]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        features
    )
    weighted_labels = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("spam").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1.0 - F.col("spam")).alias("weight")),
    )
    training_data = vectors.select("features", F.inline(weighted_labels)).filter(
        F.col("weight") > 0
    )
    model = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, tol=tolerance, maxIter=max_steps
    ).fit(training_data)
    if model.summary.totalIterations >= max_steps:
        warn_not_converged("the spam model", tolerance, max_steps)
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    ]
    margin = sum(terms, F.lit(model.intercept))
    return features.select("page", (1.0 / (1.0 + F.exp(-margin))).alias("spam_score"))


def build_link_features(
    graph: IndexedGraph, pages: DataFrame, prior: float
) -> DataFrame:
    """Return ``page``, its ``spam`` label and numeric features that do not leak that label.

    Spam rates are smoothed towards ``prior`` with a pseudocount of one to limit the effect of small samples.
    """
    links = graph.links
    neighbour_pairs = (
        links.rows.withColumn("inward", F.lit(True))
        .unionByName(links.reversed().rows.withColumn("inward", F.lit(False)))
        .groupBy("src", "dst")
        .agg(
            F.bool_or("inward").alias("refers"),
            F.bool_or(~F.col("inward")).alias("is_target"),
        )
    )
    neighbours = Arcs.stored(neighbour_pairs, links.max_degree).pinned()
    is_referrer = F.col("refers")
    is_target = F.col("is_target")
    spam = F.col("spam")

    def smoothed_rate(label: Column) -> Column:
        return (F.coalesce(F.sum(label), F.lit(0.0)) + prior) / (F.count(label) + 1)

    one_hop_features = materialize(
        neighbours.join(pages.select(F.col("id").alias("src"), "spam"))
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.log1p(F.count_if(is_referrer)).alias("referrers"),
            F.log1p(F.count_if(is_target)).alias("targets"),
            F.avg((is_referrer & is_target).cast("double")).alias("reciprocity"),
            smoothed_rate(F.when(is_referrer, spam)).alias("referrer_spam"),
            smoothed_rate(F.when(is_target, spam)).alias("target_spam"),
            smoothed_rate(spam).alias("neighbour_spam"),
            F.count(spam).alias("judged"),
        )
    )
    # A reviewed page contributes to its neighbours' spam rates, so exclude its label to avoid target leakage.
    labelled_count = F.col("judged")
    leave_one_out_count = F.greatest("judged", F.lit(1))
    two_hop_features = (
        neighbours.join(one_hop_features.withColumnRenamed("id", "src"))
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.avg(F.when(is_referrer, F.col("referrers"))).alias("referrer_referrers"),
            F.avg(F.when(is_referrer, F.col("targets"))).alias("referrer_targets"),
            F.avg("neighbour_spam").alias("with_all"),
            F.avg(
                F.col("neighbour_spam") * (labelled_count + 1) / leave_one_out_count
            ).alias("with_one_less"),
            F.avg(1.0 / leave_one_out_count).alias("own_part"),
        )
    )
    two_hop_spam_rate = F.coalesce(
        F.col("with_one_less") - spam * F.col("own_part"), "with_all"
    )
    return (
        pages.select("id", "page", "spam")
        .join(one_hop_features.drop("judged"), "id", "left")
        .join(two_hop_features, "id", "left")
        .withColumn("distant_spam", two_hop_spam_rate)
        .drop("id", "with_all", "with_one_less", "own_part")
        .fillna(
            prior, ["referrer_spam", "target_spam", "neighbour_spam", "distant_spam"]
        )
        .fillna(
            0.0,
            [
                "referrers",
                "targets",
                "reciprocity",
                "referrer_referrers",
                "referrer_targets",
            ],
        )
    )
