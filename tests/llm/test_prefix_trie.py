"""Compare the trie with a pure-Python reference built from full prefixes. All conversations are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from pyspark.sql.functions import length, lit

from tallybook.llm.list_ranking import compute_prefix_sums
from tallybook.llm.prefix_trie import build_trie, with_end_digests
from tests.support import to_multiset

SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_tokens = Counter()
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, parent = ids_by_prefix[prefix], prefix[:-1]
        leaf_counts[prefix] += not child_counts[prefix]
        saved_tokens[prefix] += (
            (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_tokens[prefix],
            sha256(terminal_ids.encode()).hexdigest(),
        )
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                ids_by_prefix[parent][0] if prefix else None,
                *stats,
            )
        )
        if prefix:
            child_counts[parent] += 1
            leaf_counts[parent] += leaf_counts[prefix]
            saved_tokens[parent] += saved_tokens[prefix]
    return nodes


def test_matches_reference_with_branching_long_chain_and_duplicates(
    spark, many_small_partitions
):
    rng = random.Random(0)
    messages = [("user", "hi"), ("assistant", "hi"), ("user", "héllo"), ("use", "rhi")]
    ids = iter(rng.sample(range(-20_000, 20_000), 900))
    conversations = {
        next(ids): rng.choices(messages, k=rng.randrange(7)) for _ in range(598)
    }
    conversations |= {next(ids): messages[:2] for _ in range(300)}
    conversations |= {next(ids): messages * repeats for repeats in (100, 150)}
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]

    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    trie = build_trie(
        turns_df,
        spark.createDataFrame(zip(conversations), "conv_id long"),
        block_arcs=500,
    )
    nodes = with_end_digests(trie).collect()
    assert to_multiset(
        [node[name] for name in NODE_COLUMNS] for node in nodes
    ) == to_multiset(build_reference_trie(conversations))
    assert sorted(
        position for node in nodes for position in (node.enter, node.exit)
    ) == list(range(1, 2 * len(nodes) + 1))


def test_handles_nulls_ties_duplicates_long_text_and_column_name_collisions(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, 5, "", ""),
        (2, 6, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 1, "user", "b"),
        (4, 1, "user", "a"),
    ]
    rows += [(5, 0, "user", "c")] * 2
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["node", "depth", "tokens"], lit(7))
    )
    shared_turns = [("", ""), ("user", long_text)]
    tied_turns = [("user", "a"), ("user", "b")]
    expected = build_reference_trie(
        {
            1: shared_turns,
            2: shared_turns,
            3: tied_turns,
            4: tied_turns,
            5: [("user", "c")] * 2,
        }
    )
    assert to_multiset(
        with_end_digests(build_trie(turns_df)).select(*NODE_COLUMNS)
    ) == to_multiset(expected)


def test_empty_input_returns_no_nodes(spark):
    assert (
        with_end_digests(
            build_trie(spark.createDataFrame([], SCHEMA), tokens=length("text"))
        ).collect()
        == []
    )


def test_list_ranking_computes_prefix_sums_and_rejects_cycles(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10**9), 200)
    items, expected = [], []
    for chain in (ids[:1], ids[1:40], ids[40:]):
        weights = [rng.randint(-9, 9) for _ in chain]
        items += zip(chain, [None, *chain], weights)
        expected += zip(chain, accumulate(weights))

    def rank_lists(rows: list[tuple], block_size: int):
        return compute_prefix_sums(
            spark.createDataFrame(rows, "id long, previous long, w int"),
            ["w"],
            ["id"],
            block_size,
        )

    assert to_multiset(rank_lists(items, 64)) == to_multiset(expected)
    with pytest.raises(ValueError, match="circle"):
        rank_lists([(1, 3, 0), (2, 1, 0), (3, 2, 0)], 1)
