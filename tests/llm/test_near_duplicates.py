import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from greentally.llm import links, near_duplicates
from greentally.llm.alignment import within_edits
from greentally.llm.arrays import mix64
from greentally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
    order_min_hashes,
)
from greentally.llm.parcels import store_bucketed
from greentally.storage import Scratch
from tests.llm.corpora import (
    DOCUMENTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def edit_distance(source, target):
    row = offsets = np.arange(len(target) + 1)
    for item in source:
        costs = np.minimum(row[1:] + 1, row[:-1] + (np.asarray(target) != item))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return int(row[-1])


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize("seed", range(40))
def test_banded_alignment_matches_exact_edit_distance(seed):
    rng = random.Random(seed)
    source = rng.choices(range(rng.choice([2, 50])), k=rng.choice([0, 3, 130, 700]))
    target = source[rng.randrange(40) :] + source[: rng.randrange(40)]
    for _ in range(rng.randrange(60)):
        pos = rng.randrange(len(target) + 1)
        target[pos : pos + rng.randrange(3)] = [1] * rng.randrange(3)
    distance = edit_distance(source, target)
    pair = (np.array(source), np.array(target))
    assert within_edits(*pair, distance) and not within_edits(*pair, distance - 1)


def test_sketches_are_sensitive_to_order_and_repetition():
    shingles = mix64(np.arange(1, 301, dtype=np.uint64))
    rows = [
        shingles,
        shingles,
        shingles[::-1],
        np.tile(shingles, 4),
        shingles[:270],
        shingles[:1],
    ]
    offsets = np.cumsum([0, *map(len, rows)])
    buckets = order_min_hashes(
        np.concatenate(rows), offsets, SimilarityConfig(repetitions=1_000)
    )
    collision_rates = (buckets[1:] == buckets[0]).mean(axis=1)
    assert collision_rates == pytest.approx([1, 0, 0.25**3, 0.9**3, 0], abs=0.05)
    for row, batched in zip(rows, buckets):
        unbatched = order_min_hashes(
            row, np.array([0, len(row)]), SimilarityConfig(repetitions=1_000)
        )
        assert (unbatched == batched).all()


def test_clusters_match_all_pairs_alignment(spark):
    """Shared boilerplate creates large buckets, so many edges do not involve a pivot."""
    header = generate_text(0, 70)
    bodies = [
        apply_random_edits(generate_text(seed // 3, 40), seed % 3 * 4, seed)
        for seed in range(3, 60)
    ]
    texts = [f"{header} {body}" for body in bodies] + [
        apply_random_edits(generate_text(70, 90), 6, n) for n in range(12)
    ]
    for step in range(8):
        texts.append(apply_random_edits(texts[-1], 9, step))
    texts.append(" ".join(texts[-1].split()[45:] + texts[-1].split()[:45]))
    words = [text.split() for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * edit_distance(words[a], np.array(words[b]))
        <= max(len(words[a]), len(words[b]))
    ]
    config = SimilarityConfig(sampled=1, repetitions=6, shingle_words=1)
    actual = dict(
        find_duplicate_clusters(
            documents(spark, texts), config, tile_texts=16
        ).collect()
    )
    assert [actual[n] for n in range(len(texts))] == label_connected_components(
        len(texts), similar_pairs
    )


def test_default_sketch_finds_pairs_down_to_similarity_threshold(spark):
    rng, texts = random.Random(0), []
    randomly_spaced = [
        rng.sample(range(200), num_edits)
        for num_edits in (20, 30, 40)
        for _ in range(20)
    ]
    evenly_spaced = [range(start, 200, 5) for start in range(5)]
    for seed, edit_positions in enumerate([*randomly_spaced, *evenly_spaced]):
        words = generate_text(seed, 200).split()
        edited = (
            f"new{pos}" if pos in edit_positions else word
            for pos, word in enumerate(words)
        )
        texts += [" ".join(words), " ".join(edited)]
    actual = dict(find_duplicate_clusters(documents(spark, texts)).collect())
    assert actual == {n: n - n % 2 for n in range(len(texts))}


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    long_text = generate_text(1, 30_000)
    short_text = generate_text(2, 50)
    texts = {
        9: long_text,
        4: apply_random_edits(long_text, 900, 1),
        5: None,
        6: "",
        7: " \n",
    }
    texts |= {2: "A  b", 3: "a b", 8: "a c"}
    pairs = [
        *texts.items(),
        (1, short_text),
        (1, short_text),
        (None, short_text),
        *[(None, "alone")] * 2,
    ]
    df = spark.createDataFrame([(*pair, None, None, None) for pair in pairs], DOCUMENTS)
    docs = with_conflicting_columns(df.coalesce(2))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [4, 5, 2, 8, 1, None]
    )


def test_assigns_cluster_to_every_edge_case_row(spark):
    text = generate_text(1, 50)
    repetitive_text = "la " * 1_000
    cases = [
        (1, text, 1),
        (1, text, 1),
        (None, text, 1),
        (7, apply_random_edits(text, 5, 1), 1),
    ]
    cases += [
        (7, generate_text(2, 50), 7),
        (4, None, 3),
        (3, " ", 3),
        (None, "alone", None),
    ]
    cases += [(8, repetitive_text, 8), (9, repetitive_text + "la " * 100, 8)]
    docs = spark.createDataFrame([row[:2] for row in cases], "doc_id long, text string")
    actual = Counter(map(tuple, find_duplicate_clusters(docs).collect()))
    assert actual == Counter((doc_id, cluster_id) for doc_id, _, cluster_id in cases)


def test_pairs_sharing_only_a_header_are_neither_aligned_nor_tiled(spark, monkeypatch):
    def make_passage(prefix):
        return " ".join(f"{prefix}x{i}" for i in range(50))

    texts = [
        f"{make_passage(f'head{n // 2}')} {make_passage(f'body{n}')}" for n in range(20)
    ]
    texts += [make_passage("copied"), apply_random_edits(make_passage("copied"), 3, 0)]
    original_aligned = near_duplicates._aligned
    original_mixed_tiles = near_duplicates._mixed_tiles
    row_counts = {}

    def count_pairs(pairs, *args):
        row_counts["aligned"] = pairs.count()
        return original_aligned(pairs, *args)

    def count_tiles(*args):
        tiles = original_mixed_tiles(*args)
        row_counts["tiled"] = tiles.count()
        return tiles

    monkeypatch.setattr(near_duplicates, "_aligned", count_pairs)
    monkeypatch.setattr(near_duplicates, "_mixed_tiles", count_tiles)
    actual = dict(find_duplicate_clusters(documents(spark, texts)).collect())
    assert actual == {n: min(n, 20) for n in range(22)}
    assert row_counts == {"aligned": 1, "tiled": 0}


@pytest.mark.parametrize("hub_rows, shuffles", [(1, 1), (50, 3)])
def test_salted_join_shuffles_bucketed_table_only_for_skewed_keys(
    spark, configure, monkeypatch, capsys, hub_rows, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(links, "LANE_ROWS", 10)
    keys = [*[0] * hub_rows, 1, 2, 2, 99, None]
    df = spark.createDataFrame(list(enumerate(keys)), "number long, id long")
    with Scratch(spark) as scratch:
        bucketed_df = store_bucketed(
            scratch, spark.range(5).selectExpr("id", "-id AS value"), "id"
        )
        joined_df = links.salted_join(df, bucketed_df, "id")
        joined_df.explain()
        actual = Counter(map(tuple, joined_df.collect()))
    assert actual == Counter(
        (key, n, -key) for n, key in enumerate(keys) if key in range(5)
    )
    plan = capsys.readouterr().out
    assert (
        "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == shuffles
    )


def test_empty_table_has_no_clusters(spark):
    assert find_duplicate_clusters(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(links, "LANE_ROWS", 10)
    nodes = random.Random(3).sample(range(90), 90)
    edges = [
        *pairwise(nodes[:25]),
        *((nodes[30], node) for node in nodes[30:80]),
        nodes[-2:],
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long").repartition(3)
    with Scratch(spark) as scratch:
        actual = dict(
            links.find_connected_components(scratch, edges_df, task_links=30).collect()
        )
    assert [actual.get(node, node) for node in range(90)] == label_connected_components(
        90, edges
    )
