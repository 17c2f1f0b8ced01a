"""The models are judged on what happened after their cut-off, which they never see."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from linkloom.learning.fitting import NotConvergedWarning
from linkloom.learning.spam import build_link_features, spam_scores
from linkloom.learning.topics import page_topics
from linkloom.operators.indexing import index_graph
from linkloom.plans.scratch import scratch_scope
from linkloom.queries import models
from tests import brute_force
from tests.support import (
    create_edges_df,
    collect_by_key,
    collect_rows,
    read_edges,
    read_rows,
    create_df,
)

REVIEW_SCHEMA = "page STRING, is_spam BOOLEAN, topic STRING"

pytestmark = pytest.mark.filterwarnings(
    "error::linkloom.learning.fitting.NotConvergedWarning"
)


def read_holdout_labels(data_dir, column, pages):
    """The verdicts after the cut-off on those pages that had no review before it."""
    reviews = read_rows(data_dir, "page_reviews", "page", column, "reviewed_at")
    known = {page for page, _, reviewed_at in reviews if reviewed_at < models.CUTOFF}
    unseen = pages.keys() - known
    return [
        (page, verdict)
        for page, verdict, _ in reviews
        if page in unseen and verdict is not None
    ]


def split_train_test_edges(data_dir):
    rows = read_rows(data_dir, "crawl_links", "src", "dst", "seen_at")
    usable = [row for row in rows if None not in row and row[0] != row[1]]
    old = {(src, dst) for src, dst, seen_at in usable if seen_at < models.CUTOFF}
    return sorted(old), {(src, dst) for src, dst, _ in usable} - old


def test_spam_scores_separate_later_verdicts(spark, medium_dir):
    scores = collect_by_key(models.learn_link_spam(spark, medium_dir))
    assert sorted(scores) == brute_force.names_of(read_edges(medium_dir))
    assert all(0 <= score <= 1 for score in scores.values())
    cases = read_holdout_labels(medium_dir, "is_spam", scores)
    spam = np.array([scores[page] for page, is_spam in cases if is_spam])
    sound = np.array([scores[page] for page, is_spam in cases if not is_spam])
    assert (np.sign(np.subtract.outer(spam, sound)).mean() + 1) / 2 >= 0.9


def test_a_page_s_features_do_not_reveal_its_own_verdict(spark):
    with scratch_scope():
        graph = index_graph(
            create_edges_df(spark, brute_force.random_edges(seed=1, pages=8, edges=25))
        )

        def features_of_first_page(verdict):
            verdicts = create_df(
                spark,
                [("p1", verdict), ("p2", 1.0), ("p3", 0.0)],
                "page STRING, spam DOUBLE",
            )
            pages = graph.pages.join(verdicts, "page", "left")
            return collect_by_key(
                build_link_features(graph, pages, prior=0.2).drop("spam")
            )["p1"]

        assert features_of_first_page(1.0) == pytest.approx(
            features_of_first_page(None)
        )


@pytest.mark.parametrize(("verdict", "score"), [(None, 0.5), (True, 1.0), (False, 0.0)])
def test_spam_scores_without_both_verdicts_are_level(spark, verdict, score):
    reviews = create_df(spark, [("a", verdict, None)], REVIEW_SCHEMA)
    assert collect_by_key(
        spam_scores(create_edges_df(spark, [("a", "b")]), reviews)
    ) == {"a": score, "b": score}


def test_topics_match_later_verdicts(spark, medium_dir):
    topics = collect_by_key(models.learn_page_topics(spark, medium_dir))
    assert sorted(topics) == brute_force.names_of(read_edges(medium_dir))
    assert None not in topics.values()
    cases = read_holdout_labels(medium_dir, "topic", topics)
    assert np.mean([topics[page] == topic for page, topic in cases]) >= 0.8


def test_many_topics_spread_and_unreached_pages_get_the_commonest(spark):
    edges = [(f"a{number}", f"b{number}") for number in range(20)] + [("far", "far")]
    reviews = [(f"b{number}", None, f"t{number}") for number in range(20)] + [
        ("absent", None, "t7")
    ]
    expected = {
        f"{side}{number}": f"t{number}" for side in "ab" for number in range(20)
    }
    found = page_topics(
        create_edges_df(spark, edges), create_df(spark, reviews, REVIEW_SCHEMA)
    )
    assert collect_by_key(found) == {**expected, "far": "t7"}


def test_a_topic_reaches_the_end_of_a_long_chain(spark):
    edges = brute_force.chain("a", 20) + brute_force.chain("b", 31)
    reviews = [
        ("a20", None, "rare"),
        ("b0", None, "left"),
        ("b31", None, "right"),
        *[("absent", None, "common")] * 3,
    ]
    assert collect_by_key(
        page_topics(
            create_edges_df(spark, edges), create_df(spark, reviews, REVIEW_SCHEMA)
        )
    ) == {
        **{f"a{number}": "rare" for number in range(21)},
        **{f"b{number}": "left" if number < 16 else "right" for number in range(32)},
    }


def test_tied_topics_go_by_name_however_often_and_whichever_way_pages_link(spark):
    edges = [
        ("middle", "left"),
        ("right", "middle"),
        ("middle", "right"),
        ("middle", "right"),
        ("left", "left"),
    ]
    reviews = create_df(
        spark, [("left", None, "arts"), ("right", None, "zoology")], REVIEW_SCHEMA
    )
    assert collect_by_key(page_topics(create_edges_df(spark, edges), reviews)) == {
        "left": "arts",
        "middle": "arts",
        "right": "zoology",
    }


def test_a_fit_that_is_cut_short_says_so(spark):
    edges = create_edges_df(spark, brute_force.random_edges(seed=1, pages=30, edges=90))
    reviews = create_df(
        spark,
        [(f"p{number}", number % 3 == 0, None) for number in range(1, 30)],
        REVIEW_SCHEMA,
    )
    with pytest.warns(NotConvergedWarning):
        spam_scores(edges, reviews, max_steps=2)


def get_validated_suggestions(spark, data_dir, old):
    """The suggested pairs, once every page is seen to have all the proper suggestions it can."""
    lists = defaultdict(list)
    for page, position, suggested in sorted(
        collect_rows(models.learn_link_suggestions(spark, data_dir))
    ):
        lists[page].append(suggested)
        assert position == len(lists[page])
    names = set(brute_force.names_of(old))
    targets = brute_force.targets_of(old)
    assert lists.keys() <= targets.keys()
    for page, known in targets.items():
        candidates = names - known - {page}
        assert (
            len(lists[page])
            == len(candidates & set(lists[page]))
            == min(10, len(candidates))
        )
    return {(page, suggested) for page, names in lists.items() for suggested in names}


def test_suggestions_beat_the_most_popular_pages(spark, medium_dir):
    old, new = split_train_test_edges(medium_dir)
    referrers = Counter(dst for _, dst in old)
    popular = sorted(referrers, key=lambda page: (-referrers[page], page))
    baseline = {
        (page, suggested)
        for page, known in brute_force.targets_of(old).items()
        for suggested in islice(
            (name for name in popular if name not in known | {page}), 10
        )
    }
    assert len(get_validated_suggestions(spark, medium_dir, old) & new) >= 1.8 * len(
        baseline & new
    )


def test_suggestions_stop_only_when_candidates_run_out(spark, odd_dir, hot_keys):
    assert get_validated_suggestions(spark, odd_dir, split_train_test_edges(odd_dir)[0])


def test_vectors_place_future_targets_near_their_source(spark, medium_dir):
    old, new = split_train_test_edges(medium_dir)
    vectors = collect_by_key(models.learn_page_vectors(spark, medium_dir))
    assert sorted(vectors) == brute_force.names_of(old)
    matrix = np.array(list(vectors.values()))
    assert matrix.shape[1] == 32
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1, atol=1e-5)
    further_away = [
        np.mean(matrix @ vectors[src] < np.dot(vectors[src], vectors[dst]))
        for src, dst in new
        if src in vectors and dst in vectors
    ]
    assert np.mean(further_away) >= 0.75


@pytest.mark.parametrize(
    ("query", "name", "time"),
    [
        (models.learn_link_spam, "page_reviews", "reviewed_at"),
        (models.learn_page_topics, "page_reviews", "reviewed_at"),
        (models.learn_link_suggestions, "crawl_links", "seen_at"),
        (models.learn_page_vectors, "crawl_links", "seen_at"),
    ],
)
def test_rows_from_the_cut_off_on_have_no_effect(
    spark, odd_dir, tmp_path, side_by_side, query, name, time
):
    def with_and_without_later_rows(query, name, time):
        cut_dir = tmp_path / query.__name__
        cut_dir.mkdir()
        for table_name in ("crawl_links", "page_reviews"):
            earlier = pc.field(time) < models.CUTOFF if table_name == name else None
            rows = pq.read_table(f"{odd_dir}/{table_name}.parquet", filters=earlier)
            pq.write_table(rows, cut_dir / f"{table_name}.parquet")
        return [
            sorted(collect_rows(query(spark, folder)))
            for folder in (odd_dir, str(cut_dir))
        ]

    full, cut = side_by_side(with_and_without_later_rows)
    assert [row[:-1] for row in full] == [row[:-1] for row in cut] != []
    assert [row[-1] for row in full] == [
        pytest.approx(row[-1], abs=1e-6) for row in cut
    ]
