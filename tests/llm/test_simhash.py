"""Test SimHash fingerprints, Hamming ball hashing and connected components against all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from newsgauge.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    compute_star_edges,
)
from newsgauge.llm.queries import near_copies
from newsgauge.llm.simhash import HammingBall, find_near_duplicates
from newsgauge.operators.sizing import create_small_frame
from tests.llm.support import (
    documents,
    load_document_texts,
    generate_words,
    make_edge_case_rows,
    get_texts_by_id,
    split_words,
)
from tests.support import assert_rows


def fingerprint_of(text: str) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(
    fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, linking pairs within Hamming distance max_distance."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def expected_groups(texts: dict[int, str]) -> list[tuple]:
    fingerprints = np.array(list(map(fingerprint_of, texts.values())), np.uint64)
    return list(
        zip(
            texts,
            fingerprints.tolist(),
            np.array(list(texts))[find_connected_components(fingerprints, 4)].tolist(),
        )
    )


@pytest.mark.parametrize(
    "max_distance, bucket_bits",
    [(0, 14), (1, 14), (2, 3), (3, 14), (4, 14), (4, 31), (4, 64)],
)
def test_edges_are_distinct_within_max_distance_and_connect_all_near_duplicates(
    max_distance, bucket_bits
):
    rng = random.Random(max_distance)
    values = {0, (1 << 64) - 1}
    for bits, max_flips in [(range(64), 5)] * 30 + [(range(52, 64), 6)] * 3:
        centre = rng.getrandbits(64)
        values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
            for _ in range(12)
        }
    fingerprints = np.array(sorted(values), np.uint64)
    ball = HammingBall(max_distance, bucket_bits)
    buckets, bucketed_fingerprints = ball.route(fingerprints)
    left, right = np.hstack(
        [
            ball.links(
                buckets[buckets % 3 == n], bucketed_fingerprints[buckets % 3 == n]
            )
            for n in range(3)
        ]
    )
    assert (np.bitwise_count(left ^ right) <= max_distance).all()
    assert len(set(zip(left, right))) == len(left)
    roots = dict(zip(*compute_star_edges(left, right)))
    assert [roots.get(value, value) for value in fingerprints] == list(
        fingerprints[find_connected_components(fingerprints, max_distance)]
    )


def test_finds_components_of_chain_and_star_graphs_across_small_tasks(spark, scattered):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [*zip(chain, chain[1:]), *((1000, 500 + leaf) for leaf in range(100))]
    edges += [(2000, 2000), (3001, 3000), (3000, 3001)]
    random.Random(1).shuffle(edges)
    expected = [
        *((node, -100) for node in range(-99, 100)),
        *((node, 500) for node in (*range(501, 600), 1000)),
    ]
    assert_rows(
        find_component_roots(
            create_small_frame(spark, edges, EDGE_SCHEMA), task_links=60
        ),
        [*expected, (3001, 3000)],
    )


def test_handles_edge_cases_and_large_near_duplicate_cluster(spark):
    words = generate_words("cloud", 600)
    variants = [
        " ".join([*words[:i], "EDIT", *words[i + 1 :]]) for i in range(0, 600, 5)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*variants, "one two", "ONE  two", "ÉA b c d", "éa b c d"]),
    ]
    result = [
        (row[0], row[1] % (1 << 64), row[2])
        for row in find_near_duplicates(documents(spark, rows)).collect()
    ]
    assert sorted(result) == expected_groups(get_texts_by_id(rows))
    assert (
        len({fingerprint for _, fingerprint, component in result if component == 0})
        > 20
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_near_duplicates_match_reference_on_sample_data(spark, given):
    expected = [
        (doc_id, f"{fingerprint:016x}", root_id)
        for doc_id, fingerprint, root_id in expected_groups(load_document_texts(given))
    ]
    assert_rows(near_copies(spark, given), expected)
