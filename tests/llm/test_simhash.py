"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    in_order,
    generate_text,
    table,
    collect_sorted_tuples,
)
from tillwise.llm.components import connected_components
from tillwise.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tillwise.operators.bounded import create_small_dataframe


def reference_fingerprint(text):
    words = (
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
        .encode()
        .split()
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(values, max_distance):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance `max_distance`."""
    component_by_value = {value: frozenset([value]) for value in values}
    for left, right in combinations(component_by_value, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and left not in component_by_value[right]:
            merged = component_by_value[left] | component_by_value[right]
            component_by_value.update(dict.fromkeys(merged, merged))
    return component_by_value


def collect_components(df, column):
    return {
        frozenset(row[1])
        for row in df.groupBy("root").agg({column: "collect_list"}).collect()
    }


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(),
        SimHashConfig(max_distance=3),
        SimHashConfig(leaves_per_subtrie=150),
    ],
)
def test_trie_join_components_match_brute_force(spark, simhash):
    rng = random.Random(1)
    centres = [0, 2**63, *(rng.getrandbits(64) for _ in range(20))] + [2**64 - 1] * 20
    unsigned_fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 25
    }
    fingerprints = [value - 2**64 * (value >= 2**63) for value in unsigned_fingerprints]
    components_df = link_fingerprints(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"), simhash
    )
    expected = {
        component
        for component in reference_components(
            fingerprints, simhash.max_distance
        ).values()
        if len(component) > 1
    }
    assert collect_components(components_df, "fingerprint") == expected


def test_connected_components_handles_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1), (-5, -5)]
    )
    components_df = connected_components(
        create_small_dataframe(spark, edges, "node long, other long"),
        links_per_task=150,
    )
    assert collect_components(components_df, "node") == set(
        map(frozenset, (range(301), range(1000, 1200), (-1, -2), (-5,)))
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    base_text = generate_text(1500, 9)
    rows = EDGE_CASE_DOCUMENTS + [
        (n, f"{base_text} {generate_text(n % 7, n)}") for n in range(100, 140)
    ]
    rows += [(n, "TWO words") for n in range(200, 500)] + [(None, "one")]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    component_by_fingerprint = reference_components(fingerprints, 2)
    ids_by_component = {
        component: [] for component in component_by_fingerprint.values()
    }
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_component[component_by_fingerprint[fingerprint]] += [doc_id] * (
            doc_id is not None
        )
    min_id_by_component = {
        component: min(doc_ids, default=None)
        for component, doc_ids in ids_by_component.items()
    }
    assert any(len(component) > 1 for component in ids_by_component)

    docs_df = table(spark, rows)
    expected = in_order(
        (row[0], f"{value:016x}", min_id_by_component[component_by_fingerprint[value]])
        for row, value in zip(rows, fingerprints)
    )
    assert (
        collect_sorted_tuples(
            group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id") == in_order(
        zip(min_id_by_component.values())
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
