"""Machine learning queries for a crawl. Models train on data before a cutoff; the rest is held out for testing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.learning.spam import spam_scores
from linkloom.learning.suggestions import link_suggestions
from linkloom.learning.topics import page_topics
from linkloom.learning.vectors import page_vectors
from linkloom.sources.graphs import load_edges
from linkloom.sources.tables import PAGE_REVIEWS

CUTOFF = datetime(2025, 5, 1, tzinfo=timezone.utc)


def _reviews_before(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    return PAGE_REVIEWS.load(spark, data_dir).filter(F.col("reviewed_at") < cutoff)


def _links_before(spark: SparkSession, data_dir: str, cutoff: datetime) -> DataFrame:
    edges = load_edges(spark, data_dir)
    return edges.filter((F.col("seen_at") < cutoff) & (F.col("src") != F.col("dst")))


def learn_link_spam(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Score each page's likelihood of being link spam, using reviewed pages as training data."""
    return spam_scores(
        load_edges(spark, data_dir), _reviews_before(spark, data_dir, cutoff)
    )


def learn_page_topics(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict each page's topic, using reviewed pages as training data."""
    return page_topics(
        load_edges(spark, data_dir), _reviews_before(spark, data_dir, cutoff)
    )


def learn_link_suggestions(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict ten links that each page is likely to add."""
    return link_suggestions(_links_before(spark, data_dir, cutoff))


def learn_page_vectors(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Learn low-dimensional page embeddings in which nearby pages in the graph have similar vectors."""
    return page_vectors(_links_before(spark, data_dir, cutoff))
