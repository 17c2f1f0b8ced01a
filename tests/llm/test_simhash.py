"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from linkloom.llm import queries
from linkloom.llm.groups import find_connected_components
from linkloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    find_fingerprint_links,
    near_duplicate_groups,
)
from linkloom.plans.scratch import scratch_scope
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, find_components, random_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_rows,
    create_df,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, distance):
    links = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= distance
    )
    return find_components(fingerprints, links)


def reference_representatives(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints}, 3)
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    return [
        (
            i,
            value,
            min(
                (j for j, other in rows_with_id if other in groups[value]), default=None
            ),
        )
        for i, value in fingerprints
    ]


def test_fingerprint_bit_counts_do_not_overflow_on_long_text():
    assert compute_fingerprint(b"a b c " * 70_000 + b"a b", 3) == reference_fingerprint(
        "a b c a b"
    )


def make_fingerprint_clusters():
    """Generate fingerprints from random walks flipping 1-5 bits per step, plus a dense cluster around one value."""
    rng, fingerprints = random.Random(3), {0, ALL_BITS}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(150)
    }
    return {value - 2**63 for value in fingerprints}


def check_links(spark, distance, bucket_variants):
    fingerprints = make_fingerprint_clusters()
    with scratch_scope():
        fingerprints_df = create_df(
            spark, [(value,) for value in fingerprints], "fingerprint BIGINT"
        )
        links = collect_rows(
            find_fingerprint_links(fingerprints_df, distance, bucket_variants)
        )
    assert find_components(fingerprints, links) == reference_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize(
    ("distance", "bucket_variants"),
    [(0, 99), (1, 999), (2, 1), (3, 30_000), (4, 10**6)],
)
def test_links_produce_same_components_as_pairwise_comparison(
    spark, side_by_side, distance, bucket_variants
):
    side_by_side(lambda **params: check_links(spark, **params))


@pytest.mark.parametrize("links_per_task", [5, 1000])
def test_connected_components_are_independent_of_links_per_task(spark, links_per_task):
    rng = random.Random(8)
    links = [tuple(rng.sample(range(-40, 40), 2)) for _ in range(50)]
    with scratch_scope():
        actual = collect_by_key(
            find_connected_components(
                create_df(spark, links, "src BIGINT, dst BIGINT"), links_per_task
            )
        )
    assert actual == {
        node: min(component)
        for node, component in find_components(sum(links, ()), links).items()
    }


NEAR_DUPLICATES = [
    (i, f"{random_text(1, 600)} {random_text(i, 3).upper()}") for i in range(60)
]
ROWS = [
    *EDGE_CASE_TEXTS,
    *NEAR_DUPLICATES,
    (None, random_text(7, 9)),
    *((100 + i, random_text(2, 20)) for i in range(40)),
]


def test_grouping_handles_edge_case_rows_and_large_clusters(spark, as_if_huge):
    groups_df = near_duplicate_groups(documents(spark, ROWS)).select(
        "doc.doc_id", "fingerprint", "leader"
    )
    actual = [
        (i, value & ALL_BITS, representative["doc_id"])
        for i, value, representative in collect_rows(groups_df)
    ]
    assert_same_rows(actual, reference_representatives(ROWS))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")),
        {(representative,) for _, _, representative in reference_representatives(ROWS)},
    )


def test_simhash_groups_query_on_sample_corpus(spark, small_dir):
    representatives = reference_representatives(
        read_rows(small_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", representative)
        for doc_id, value, representative in representatives
    ]
    assert_same_rows(collect_rows(queries.simhash_groups(spark, small_dir)), expected)
