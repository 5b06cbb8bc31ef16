"""Build a Merkle manifest for a dataset: one root digest, plus an inclusion proof for every row.

Each source has a tree over its rows, and a top-level tree combines the source roots. A tree's leaves are split into
aligned partitions, each of which builds its own subtree. The upper levels come from a butterfly exchange: in round
``r``, partitions whose indices differ only in digit ``r`` exchange their roots, and each computes the parent digest
independently. After the last round every partition has the root and its own path to it, so no top-down pass is needed.

Digests are SHA-256 in lowercase hex. A parent's digest is the hash of its children's concatenated hex digests.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallybook.frames import join_on_keys
from tallybook.operators.running import with_running_sums
from tallybook.skew import is_hot_key, look_up
from tallybook.storage.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level, from leaf to root, holding the concatenated digests of the left and right siblings.
_PROOF_TYPE = "array<struct<before string, after string>>"


@dataclass(frozen=True)
class TreeConfig:
    """Maximum children per node (``fanout``) and levels per partition (``local_levels``, which affects no digest)."""

    fanout: int = 3
    local_levels: int = 5

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError(
                "a tree needs a fanout of 2 or more, and a partition at least one level"
            )


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return a row's digest. Null fields are encoded as ``-``, and all others as ``<byte length>:<value>``."""
    string_fields = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded_fields = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in string_fields
    )
    return sha2(concat(*encoded_fields), 256)


def build_manifest(
    docs: DataFrame,
    config: TreeConfig = TreeConfig(),
    fields: Sequence[str] = LEAF_FIELDS,
    note: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``leaf``, its source's ``subroot``, the ``root`` and its ``proof``.

    A source's leaves are sorted by ``doc_id``, nulls first, with ties broken by digest. Sources are sorted by UTF-8
    bytes; null is a separate source and sorts first. Each group of ``fanout`` consecutive nodes is hashed into a parent
    until one node remains. A shorter final group also gets a parent, even if it has only one node. In a single-leaf
    tree, the leaf is the root.

    Texts are hashed in full and never shuffled. Null and empty values hash differently. Each duplicate row gets its own
    leaf. Columns not in ``fields`` are ignored, but a small value given as ``note`` is passed through under that name.
    Empty input gives an empty manifest.
    """
    note_fields = [] if note is None else [note.alias("note")]
    item = struct("doc_id", leaf_digest(fields).alias("leaf"), *note_fields)
    # The last sort key exists only to spread heavily duplicated rows across tasks.
    leaves = materialize(
        docs.select(
            "source", item.alias("item"), monotonically_increasing_id().alias("copy")
        )
    )
    partitions = _build_partition_subtrees(
        leaves.withColumnRenamed("source", "tree"),
        ["item.doc_id", "item.leaf", "copy"],
        config,
    )

    first_partitions = partitions.filter(col("part") == 0)
    subroots = first_partitions.select(
        lit(0).alias("tree"), struct("tree", col("root").alias("leaf")).alias("item")
    )
    source_proofs = _build_proofs(
        _build_partition_subtrees(subroots, ["item.tree"], config), config, "root"
    ).select("item.tree", "root", col("proof").alias("above"))
    is_hot = is_hot_key(first_partitions, ["tree"], weight="parts")
    with_root = look_up(
        partitions.withColumnRenamed("root", "subroot"),
        materialize(source_proofs),
        ["tree"],
        busy=is_hot,
    )
    proofs = _build_proofs(
        with_root.withColumn("upper", concat("upper", "above")),
        config,
        "tree",
        "subroot",
        "root",
    )
    passthrough_cols = [] if note is None else ["item.note"]
    source = col("tree").alias("source")
    return proofs.select(
        "item.doc_id",
        source,
        "item.leaf",
        "subroot",
        "root",
        "proof",
        *passthrough_cols
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root digest from ``leaf`` and its inclusion ``proof``."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def verify_rows(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``verified`` flag, true if a proof in ``manifest`` links it to ``root``.

    Only ``root`` has to be trusted. Proofs are evaluated before the join, so only digests are shuffled.
    """
    verified_leaves = manifest.filter(
        compute_root_from_proof("leaf", "proof") == root
    ).select("leaf", lit(True).alias("verified"))
    leaves = materialize(docs.select("doc_id", leaf_digest(fields).alias("leaf")))
    return (
        look_up(leaves, materialize(verified_leaves.distinct()), ["leaf"], "left")
        .drop("leaf")
        .fillna({"verified": False})
    )


def _build_partition_subtrees(
    items: DataFrame, order_by: Sequence[str], config: TreeConfig
) -> DataFrame:
    """Materialize one row per partition (``part``) of each ``tree``, from ``item`` structs with a ``leaf`` field.

    Each row holds the partition's ``items``, its subtree ``levels``, the tree's ``root`` and the ``upper`` proof steps.
    """
    partition_size = config.fanout**config.local_levels
    partition_counts = materialize(
        items.groupBy("tree").agg(
            _int_div(count("*") + partition_size - 1, partition_size).alias("parts")
        )
    )
    partitions = (
        with_running_sums(items, ["tree"], order_by, {"place": lit(1)})
        .groupBy("tree", _int_div(col("place") - 1, partition_size).alias("part"))
        .agg(sort_array(collect_list(struct("place", "item")))["item"].alias("items"))
    )

    def add_level(levels: Column, _: Column) -> Column:
        nodes = element_at(levels, -1)
        starts = sequence(lit(1), size(nodes), lit(config.fanout))
        parents = transform(
            starts, lambda start: _parent_digest(F.slice(nodes, start, config.fanout))
        )
        is_root = (col("parts") == 1) & (size(nodes) == 1)
        return when(is_root, levels).otherwise(array_append(levels, parents))

    levels = aggregate(
        array_repeat(lit(0), config.local_levels), array("items.leaf"), add_level
    )
    with_counts = look_up(
        partitions,
        partition_counts,
        ["tree"],
        busy=is_hot_key(partition_counts, ["tree"], weight="parts"),
    )
    subtrees = materialize(
        with_counts.withColumn("levels", levels).withColumn(
            "node", element_at("levels", -1)[0]
        )
    )

    max_partitions = partition_counts.agg(F.max("parts")).first()[0] or 1
    paths = _butterfly_merge_roots(
        subtrees.select("tree", "parts", "part", "node"), max_partitions, config.fanout
    )
    return materialize(join_on_keys(subtrees.drop("node"), paths, ["tree", "part"]))


def _butterfly_merge_roots(
    nodes: DataFrame, max_partitions: int, fanout: int
) -> DataFrame:
    """Merge the partitions' subtree roots (``node``) into the tree's ``root`` and each one's ``upper`` proof steps.

    If a tree's last group is missing a partition, a placeholder receives the parent and forwards it in later rounds.
    As a result, no group has more than ``fanout`` members and no partition sends to more than one group.
    """
    part = col("part")
    digit = col("digit")
    members = col("members")
    state = nodes.withColumn("upper", array().cast(_PROOF_TYPE))
    stride = 1
    while stride < max_partitions:
        is_root = col("parts") <= stride
        current_steps = get(members["upper"], digit)
        state = (
            state.groupBy(
                "tree",
                "parts",
                (part - _int_div(part, stride) % fanout * stride).alias("first"),
            )
            .agg(
                sort_array(collect_list(struct("part", "node", "upper"))).alias(
                    "members"
                )
            )
            .withColumn(
                "digit",
                explode(sequence(lit(0), when(is_root, 0).otherwise(fanout - 1))),
            )
            .select(
                "tree",
                "parts",
                (col("first") + digit.cast("long") * stride).alias("part"),
                when(is_root, members[0]["node"])
                .otherwise(_parent_digest(members["node"]))
                .alias("node"),
                when(is_root, current_steps)
                .otherwise(
                    array_append(
                        current_steps, _proof_step(members["node"], digit, fanout)
                    )
                )
                .alias("upper"),
            )
        )
        stride *= fanout
    return state.select("tree", "part", col("node").alias("root"), "upper")


def _build_proofs(
    partitions: DataFrame, config: TreeConfig, *passthrough_cols: str
) -> DataFrame:
    """Explode partitions into one row per ``item``, with its full ``proof``."""
    steps = (
        _proof_step(
            get("levels", level),
            _int_div(col("place"), config.fanout**level).cast("int"),
            config.fanout,
        )
        for level in range(config.local_levels)
    )
    proof = concat(F.slice(array(*steps), 1, size("levels") - 1), "upper")
    exploded = partitions.select("*", posexplode("items").alias("place", "item"))
    return exploded.select(*passthrough_cols, "item", proof.alias("proof"))


def _proof_step(nodes: Column, index: Column, fanout: int) -> Column:
    """Return the sibling digests of the node at zero-based ``index`` in one level of ``nodes``."""
    offset = index % fanout
    before = F.slice(nodes, index - offset + 1, offset)
    after = F.slice(nodes, index + 2, fanout - 1 - offset)
    return struct(
        array_join(before, "").alias("before"), array_join(after, "").alias("after")
    )


def _parent_digest(children: Column) -> Column:
    return sha2(array_join(children, ""), 256)


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))
