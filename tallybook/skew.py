"""Join helpers that minimize shuffling and handle key skew, regardless of the session configuration."""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallybook.frames import join_on_keys
from tallybook.session import task_count
from tallybook.storage.scratch import materialize

# Minimum row count for a hot key. Keys with fewer rows are not worth handling separately.
BUSY_ROWS = 200

# Maximum number of hot keys, which also caps the number of broadcast rows regardless of cluster size.
MAX_HOT_KEYS = 20_000

# Approximate sample size per task, enough to estimate one task's share of the rows to within about 3%.
_SAMPLES_PER_TASK = 1000

# Keys tracked per task by the top-k sketch, enough to estimate one task's share of the rows to within about 8%.
_TRACKED_KEYS_PER_TASK = 32

# Bloom filter sizing: the target number of values per 64-bit word, and the maximum number of words (16 MB).
_VALUES_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 21

# At this many values per word, the false positive rate is about one third.
_MAX_VALUES_PER_WORD = 24


class HotKeyStats:
    """Row counts of the top N ``keys``, where N is the task count. Any other key has at most one task's share of rows.

    By default this scans the rows once and shuffles every distinct key. If the keys are already counted, pass the
    counts as ``rows`` and name the count column in ``weight``. Alternatively, pass ``row_count`` to shuffle only a
    sample, whose size depends on the cluster rather than the data. These statistics never affect query results.

    Nothing is read if ``known`` supplies the counts by key hash, as in :func:`materialize_with_key_stats`.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        row_count: int | None = None,
        known: Mapping[int, int] | None = None,
    ):
        self._tasks = task_count(rows.sparkSession)
        self._fingerprint = _fingerprint(rows, keys)
        if known is not None:
            self._counts = {
                key: count for key, count in known.items() if count >= BUSY_ROWS
            }
        elif weight or row_count is None:
            self._counts = self._commonest(rows, weight)
        elif row_count < BUSY_ROWS:
            self._counts = {}
        else:
            self._counts = self._commonest(
                rows.sample(
                    min(_SAMPLES_PER_TASK * self._tasks / row_count, 1.0), seed=0
                )
            )

    def _commonest(self, rows: DataFrame, weight: str | None = None) -> dict[int, int]:
        return dict(
            rows.groupBy(self._fingerprint.alias("key"))
            .agg((F.sum(weight) if weight else F.count("*")).alias("count"))
            .filter(col("count") >= BUSY_ROWS)
            .orderBy(desc("count"), "key")
            .limit(min(self._tasks, MAX_HOT_KEYS))
            .collect()
        )

    @property
    def is_busy(self) -> Column:
        """Predicate that is true for rows with a hot key."""
        return (
            self._fingerprint.isin(list(self._counts)) if self._counts else lit(False)
        )

    @property
    def parts(self) -> Column:
        """Number of salt buckets a key needs so that each holds at most one task's share of the rows."""
        total = sum(self._counts.values())
        keys_by_salt_count = defaultdict(list)
        for key, count in self._counts.items():
            # Round up to a power of two to keep the number of IN lists small.
            keys_by_salt_count[
                1 << (math.ceil(count * self._tasks / total) - 1).bit_length()
            ].append(key)
        cases = (
            when(self._fingerprint.isin(keys), salt_count)
            for salt_count, keys in keys_by_salt_count.items()
            if salt_count > 1
        )
        return coalesce(*cases, lit(1))


def is_hot_key(
    rows: DataFrame,
    keys: Sequence[str],
    weight: str | None = None,
    row_count: int | None = None,
) -> Column:
    """Return a predicate on ``keys`` that matches the hot keys found by :class:`HotKeyStats`."""
    return HotKeyStats(rows, keys, weight, row_count).is_busy


def materialize_with_key_stats(
    rows: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, HotKeyStats]:
    """Materialize ``transform(rows)`` and collect hot key statistics for ``rows`` in a single pass.

    Each task builds a top-k sketch of its ``keys`` in bounded memory, so the statistics need no extra job or shuffle.
    """
    observation = Observation()
    top_k = min(task_count(rows.sparkSession), MAX_HOT_KEYS)
    sketch = call_function(
        "approx_top_k",
        _fingerprint(rows, keys),
        lit(top_k),
        lit(top_k * _TRACKED_KEYS_PER_TASK),
    )
    materialized = materialize(
        transform(rows.observe(observation, to_json(sketch).alias("keys")))
    )
    try:
        top_keys = json.loads(observation.get.get("keys") or "[]")
    except Py4JJavaError:
        # Spark prunes a stage that turns out to be empty from the plan, and fetching its observed metrics then fails.
        top_keys = []
    return materialized, HotKeyStats(
        rows, keys, known={entry["item"]: entry["count"] for entry in top_keys}
    )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_count: Column
) -> DataFrame:
    """Inner join ``rows`` to a ``table`` that may have any number of rows per key, and so cannot be broadcast.

    The ``rows`` of each key are hashed into ``salt_count`` buckets, and the table's rows for that key are replicated to
    every bucket. ``salt_count`` is an expression over the join keys. The join is null-safe.
    """
    salted = rows.withColumn("_part", pmod(F.hash(*rows.columns), salt_count))
    replicated = table.withColumn("_part", explode(sequence(lit(0), salt_count - 1)))
    return join_on_keys(salted, replicated, [*keys, "_part"], "inner").drop("_part")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    busy: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` of any size that has one row per key. The join is null-safe.

    Rows with a hot key, selected by ``busy``, avoid the shuffle: the few table rows for those keys are broadcast. The
    rest use a regular join. Both sides are scanned more than once, so materialize them first if they are expensive.
    """
    busy = is_hot_key(rows, keys) if busy is None else busy
    hot_joined = join_on_keys(
        rows.filter(busy), broadcast(table.filter(busy)), keys, how
    )
    return hot_joined.unionByName(
        join_on_keys(rows.filter(~busy), table.filter(~busy), keys, how)
    )


def fits_bloom_filter(value_count: int) -> bool:
    """Return whether :func:`bloom_might_contain` still rejects most non-members with ``value_count`` values."""
    return value_count <= _MAX_VALUES_PER_WORD * _MAX_FILTER_WORDS


def bloom_might_contain(
    table: DataFrame, key: str, value_count: int | None = None
) -> Column:
    """Return a predicate that matches every non-null ``key`` in ``table``, with few false positives, and never null.

    It uses a Bloom filter of bounded size, so non-matching rows can be dropped before the shuffle. Beyond about ten
    million values the false positive rate rises, and the downstream join removes the extra rows.
    The table is counted unless ``value_count`` is given.
    """
    value_count = table.count() if value_count is None else value_count
    word_count = min(value_count // _VALUES_PER_WORD + 1, _MAX_FILTER_WORDS)
    key_hash = xxhash64(col(key).cast(table.schema[key].dataType))
    word_index = pmod(key_hash, lit(word_count))
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, shiftright(key_hash, n).cast("int"))
        for n in (40, 46, 52)
    )
    bit_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = (
        table.select(word_index.alias("id"), bit_mask.alias("bits"))
        .union(table.sparkSession.range(word_count).select("id", lit(0)))
        .groupBy("id")
        .agg(bit_or("bits").alias("bits"))
        .agg(sort_array(collect_list(struct("id", "bits")))["bits"])
    )
    filter_word = materialize(bloom_filter.toDF("words")).scalar()[
        word_index.cast("int")
    ]
    return col(key).isNotNull() & (filter_word.bitwiseAND(bit_mask) == bit_mask)


def bloom_prefilter(
    table: DataFrame, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Filter ``table`` to the ``keys`` present in ``rows``, with few false positives. Matching is null-safe.

    This applies :func:`bloom_might_contain` rather than a join. The ``rows`` are counted unless ``row_count`` is given.
    """
    coerced_keys = rows.select(*keys).union(table.select(*keys))
    key_hash = _fingerprint(coerced_keys, keys)
    might_match = bloom_might_contain(
        rows.select(key_hash.alias("_key")), "_key", row_count
    )
    return table.withColumn("_key", key_hash).filter(might_match).drop("_key")


def _fingerprint(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` after casting to their types in ``rows``, so both sides of a join agree even if types differ."""
    return xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
