"""Build a trie of conversation prefixes and measure the tokens saved by computing each shared turn only once.

Each node is a distinct prefix of turns. Subtree aggregates use the Euler-tour technique (Tarjan and Vishkin, 1985):
every node has an entry arc and an exit arc, the arcs form a linked list that traverses the trie, and that list is
ranked. A subtree is the range between a node's two arcs, so its sums are differences of prefix sums. No step is limited
by the trie's depth or by a node's fan-out.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    md5,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallybook.llm.corpus import text_or_empty
from tallybook.llm.list_ranking import BLOCK_ITEMS, compute_prefix_sums
from tallybook.operators.running import (
    accumulate_slices,
    slice_by_range,
    with_running_sums,
)
from tallybook.skew import is_hot_key, look_up
from tallybook.storage.scratch import materialize, materialize_result

# A prefix is identified by this many independent sums of 32-bit hashes of its turns and their positions.
_HASH_LANES = 4

# Conversation ids are concatenated in chunks, each covering a range of 2 ** _PIECE_BITS ids.
_PIECE_BITS = 12
_DIGESTS_PER_BATCH = 10_000


class Trie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    block_arcs: int = BLOCK_ITEMS,
) -> Trie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, with an empty root at depth 0.

    Each node is keyed by ``node`` and has these columns:

    - ``conv_id`` and ``n_convs``: the minimum id and the number of conversations that start with this prefix;
    - ``depth``, and ``parent_conv_id``, which is null for the root;
    - ``n_children``, and ``n_leaves``: the number of leaves in its subtree, including the node itself if it is one;
    - ``saved_tokens``: the sum over its subtree of the ``tokens`` in each node's last turn times ``n_convs - 1``. By
      default, each UTF-8 byte counts as one token;
    - ``enter`` and ``exit``: its positions in the Euler tour. The positions of its descendants lie between them.

    Full texts are compared by digest and are never shuffled. A null role or text is treated as empty. Turns are ordered
    by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns. Rows with a null id
    are dropped, and other columns are ignored. ``conv_ids`` can add conversations that have no turns. If there are no
    conversations, the trie has no nodes.
    """
    prefixes = materialize_result(lambda: _build_prefix_keys(turns, conv_ids, tokens))
    nodes = materialize_result(lambda: _build_linked_nodes(prefixes))
    tour = compute_prefix_sums(
        _build_euler_tour(nodes),
        ["place", "leaves", "saved"],
        ["conv_id", "depth"],
        block_arcs,
    )

    def sum_over_subtree(column_name: str) -> Column:
        return F.sum(
            when(col("id") % 2 == 1, col(column_name)).otherwise(-col(column_name))
        )

    subtree_stats = tour.groupBy(shiftright("id", 1).alias("number")).agg(
        sum_over_subtree("leaves").alias("n_leaves"),
        sum_over_subtree("saved").alias("saved_tokens"),
        F.min("place").alias("enter"),
        F.max("place").alias("exit"),
    )
    node_attributes = nodes.select(
        "number", "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children"
    )
    terminal_nodes = prefixes.groupBy("conv_id").agg(
        max_by("node", "depth").alias("node")
    )
    return Trie(
        node_attributes.join(subtree_stats, "number").drop("number"), terminal_nodes
    )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the digest of the sorted, comma-separated ids of conversations ending there.

    A very large number of conversations may be identical, so their ids are sorted and concatenated in chunks across
    many tasks. Only those chunks are streamed through the hash function, which must receive them in order.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    chunks = trie.ends.groupBy(
        "node", shiftright("conv_id", _PIECE_BITS).alias("piece")
    ).agg(joined_ids.alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    digests = sorted_chunks.mapInArrow(
        _compute_end_digests, "node binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_prefix_keys(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return one row per conversation and ``depth`` (starting at 0), with its ``node`` and ``parent`` keys.

    Keys are built from running sums rather than a hash chain, so a very long conversation can be split across tasks.
    """
    conv_id = col("conv_id").cast("long")
    role = text_or_empty("role")
    text = text_or_empty()
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    token_count = octet_length(text) if tokens is None else tokens
    hashed_turns = turns.select(
        conv_id,
        "turn",
        digest.alias("digest"),
        token_count.cast("long").alias("tokens"),
    )
    hashed_turns = materialize(hashed_turns.filter(isnotnull("conv_id")))

    sliced = slice_by_range(hashed_turns, ["conv_id", "turn", "digest"])
    with_depth = accumulate_slices(
        sliced.withColumn("depth", lit(1)), ["conv_id"], ["turn", "digest"], ["depth"]
    )
    hash_terms = {
        f"sum_{lane}": shiftright(xxhash64(lit(lane), "depth", "digest"), 32)
        for lane in range(_HASH_LANES)
    }
    prefixes = accumulate_slices(
        with_depth.withColumns(hash_terms), ["conv_id"], ["depth"], list(hash_terms)
    ).select(
        "conv_id",
        "depth",
        "tokens",
        _key(col("depth"), *map(col, hash_terms)).alias("node"),
        _key(
            col("depth") - 1, *(col(name) - term for name, term in hash_terms.items())
        ).alias("parent"),
    )
    all_conv_ids = (
        hashed_turns.select("conv_id")
        if conv_ids is None
        else hashed_turns.select("conv_id").union(conv_ids.select(conv_id))
    )
    root_columns = {
        "depth": lit(0),
        "tokens": lit(0),
        "node": _key(*[lit(0)] * (1 + _HASH_LANES)),
    }
    return prefixes.unionByName(
        all_conv_ids.dropna().distinct().withColumns(root_columns),
        allowMissingColumns=True,
    )


def _key(*columns: Column) -> Column:
    return unhex(md5(concat_ws(",", *columns)))


def _build_linked_nodes(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefixes into nodes, give siblings consecutive ``number`` values, and join in parent attributes."""
    nodes = prefixes.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        F.max("tokens").alias("tokens"),
    )
    nodes = materialize(
        with_running_sums(nodes, [], ["parent", "conv_id"], {"number": lit(1)})
    )
    child_stats = nodes.groupBy(col("parent").alias("node")).agg(
        F.min("number").alias("first_child"), count("*").alias("n_children")
    )
    nodes = materialize(
        nodes.join(child_stats, "node", "left").fillna({"n_children": 0})
    )
    parents = nodes.filter(col("n_children") > 0).select(
        col("node").alias("parent"),
        col("number").alias("parent_number"),
        col("conv_id").alias("parent_conv_id"),
        col("first_child").alias("first_sibling"),
        col("n_children").alias("siblings"),
    )
    return look_up(
        nodes,
        parents,
        ["parent"],
        "left",
        is_hot_key(parents, ["parent"], weight="siblings"),
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the tour as a linked list. Arc ``2n`` enters node ``n``; arc ``2n + 1`` exits it and holds its metrics."""
    node_number = col("number")
    is_leaf = col("n_children") == 0

    def build_arc(
        arc_id: Column, previous_id: Column, leaf_count: Column, saved_tokens: Column
    ) -> Column:
        return struct(
            arc_id.alias("id"),
            previous_id.alias("previous"),
            leaf_count.alias("leaves"),
            saved_tokens.alias("saved"),
        )

    parent_entry = 2 * col("parent_number")
    previous_sibling_exit = 2 * (node_number - 1) + 1
    entry_predecessor = when(
        node_number > col("first_sibling"), previous_sibling_exit
    ).otherwise(parent_entry)
    last_child_exit = 2 * (col("first_child") + col("n_children") - 1) + 1
    exit_predecessor = when(is_leaf, 2 * node_number).otherwise(last_child_exit)
    arcs = array(
        build_arc(2 * node_number, entry_predecessor, lit(0), lit(0)),
        build_arc(
            2 * node_number + 1,
            exit_predecessor,
            is_leaf.cast("int"),
            (col("n_convs") - 1) * col("tokens"),
        ),
    )
    return nodes.select("conv_id", "depth", lit(1).alias("place"), inline(arcs))


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for index, (_, ids) in enumerate(node_chunks):
                digest.update((f",{ids}" if index else ids).encode())
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), ["node", "ends_sha256"])
