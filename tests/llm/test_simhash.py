"""Test SimHash fingerprints and connected components against brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import collect_list, count
from xxhash import xxh64_intdigest

from stayscope.llm.cells import assign_cells
from stayscope.llm.components import find_connected_components
from stayscope.llm.jobs import group_near_duplicates
from stayscope.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_roots,
    find_near_duplicate_groups,
    simhash,
    split_hot_keys,
)
from stayscope.sources.tables import create_small_df
from stayscope.sources.workspace import scratch
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.sample_data import read_rows


def reference_simhash(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercase_text)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    groups = {key: {key} for key in fingerprints}
    for (a, hash_a), (b, hash_b) in combinations(fingerprints.items(), 2):
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= max_distance and groups[
            a
        ] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {key: min(group) for key, group in groups.items()}


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b\n",
        "One",
        "a b c",
        "a b c d e",
        "ÉA\xa0b\x1cc  D\te f",
        "a b " * 40_000,
    ],
    ids=len,
)
def test_simhash_matches_reference_implementation(text):
    assert simhash(text) % 2**64 == reference_simhash(text)


def test_near_duplicate_groups_match_brute_force_on_dataset(spark, small_dir):
    input_rows = read_rows(small_dir, "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in input_rows}
    components = reference_connected_components(fingerprints, 4)
    assert len(set(components.values())) < len(components)
    assert sorted(group_near_duplicates(spark, small_dir).collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(components)
    ]


@pytest.mark.parametrize("max_distance", [1, 4, 5])
def test_components_are_exact_with_hot_keys_and_multiple_batches(
    spark, set_conf, max_distance
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    values += [rng.getrandbits(12) for _ in range(40)] + [
        rng.getrandbits(40) for _ in range(40)
    ]
    for _ in range(300):
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance + 1])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in values}
    with scratch(spark) as materialize:
        fingerprints_df = create_small_df(
            spark, zip(signed_to_unsigned), "fingerprint bigint"
        )
        roots = dict(
            find_fingerprint_roots(
                fingerprints_df, max_distance, materialize, block_rows=16
            ).collect()
        )
    assert {
        key: roots.get(key, key) for key in signed_to_unsigned
    } == reference_connected_components(signed_to_unsigned, max_distance)


def test_components_are_exact_when_fingerprints_share_one_segment(spark):
    rng = random.Random(0)
    values = [rng.getrandbits(43) << 21 for _ in range(400)]
    for _ in range(300):
        flipped_bits = rng.sample(range(21, 42), 2) + rng.sample(
            range(42, 64), rng.choice([2, 3])
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in values}
    with scratch(spark) as materialize:
        fingerprints_df = create_small_df(
            spark, zip(signed_to_unsigned), "fingerprint bigint"
        )
        roots = dict(
            find_fingerprint_roots(
                fingerprints_df, 4, materialize, block_rows=8
            ).collect()
        )
    assert {
        key: roots.get(key, key) for key in signed_to_unsigned
    } == reference_connected_components(signed_to_unsigned, 4)


def test_splits_hot_keys_from_collisions_but_not_from_near_duplicates(spark):
    fingerprint_expr = "IF(key = 0, xxhash64(id), id << 5 & 1057) AS fingerprint"
    postings_df = spark.range(20_000).selectExpr("id % 2 AS key", fingerprint_expr)
    key_counts_df = postings_df.groupBy("key").agg(count("*").alias("n_rows"))
    with scratch(spark) as materialize:
        split_df, _ = split_hot_keys(postings_df, key_counts_df, 4, 512, materialize)
        assert split_df.groupBy("key").count().filter("count > 20").collect() == [
            (1, 10_000)
        ]


def test_splits_hot_key_into_small_cells_covering_all_pairs(spark):
    postings_df = spark.range(200).selectExpr("7L AS key", "id")
    key_counts_df = create_small_df(spark, [(7, 200)], "key bigint, n_rows bigint")
    with scratch(spark) as materialize:
        cells = assign_cells(postings_df, "id", key_counts_df, 20, materialize).groupBy(
            "cell"
        )
        ids_per_cell = [
            sorted(ids) for _, ids in cells.agg(collect_list("id")).collect()
        ]
    assert max(map(len, ids_per_cell)) < 70
    assert (
        len({pair for ids in ids_per_cell for pair in combinations(ids, 2)})
        == 200 * 199 // 2
    )


def test_connected_components_map_chains_and_hubs_to_smallest_node(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *pairwise(range(100)),
        *pairwise(shuffled_nodes),
        *((300, i) for i in range(200, 301)),
    ]
    with scratch(spark) as materialize:
        roots = find_connected_components(
            create_small_df(spark, edges, "a bigint, b bigint"), materialize
        ).collect()
    expected = {node: min(node // 100, 2) * 100 for node in range(301)}
    assert sorted(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_deduplicates_edge_case_rows_to_one_document_per_group(spark):
    long_text = generate_text(1, 50_000)
    duplicate_text = generate_text(2, 300)
    unique_text = generate_text(3, 300)
    rows = [
        (5, None),
        (6, ""),
        (2, long_text + " more"),
        (3, long_text),
        (None, long_text),
        (None, unique_text),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (9, duplicate_text), (9, duplicate_text)])
    )
    groups = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert len(groups) == 8
    assert set(groups) == {
        (5, 5),
        (6, 5),
        (2, 2),
        (3, 2),
        (None, 2),
        (None, None),
        (9, 9),
    }
    deduped_docs = collect_by_key(drop_near_duplicates(docs_df), "doc_id")
    assert (
        set(deduped_docs) == {5, 2, 9, None}
        and deduped_docs[None]["text"] == unique_text
    )
    assert_columns_passed_through(list(deduped_docs.values()))


def test_handles_empty_input(spark):
    assert records(drop_near_duplicates(documents(spark, []))) == []
