"""MinHash fingerprints for estimating document similarity, implemented with DataFrame functions only.

A text is represented as the set of its lowercased words, each weighted by ``1 + ln(count)``. A fingerprint is a
sequence of samples from that set, drawn by consistent weighted sampling (Ioffe, 2010). Two texts match in a sample with
probability equal to their generalised Jaccard similarity: the sum of minimum weights over the sum of maximum weights.

For each sample, a term draws ``r`` and ``c`` from Gamma(2, 1) and ``b`` from (0, 1), all hashed from the term alone.
Its level is ``t = floor(ln(weight) / r + b)`` and its rank is ``c / exp(r (t - b + 1))``. The sample is the term with
the minimum rank, together with its level.

Logarithms are slow in Spark, so the three variables are drawn in a way that mostly avoids them. A Gamma(2, 1) variable
is the sum of two exponential variables, and the ratio of either to the sum is uniform and independent of the sum. Given
exponential ``x``, ``y`` and ``z``, let ``c = x + y``, ``r = ln(c / x) + z`` and ``b = z / r``. The rank is then
``x / exp(r t)``. At level 0, which includes every word that occurs once, this reduces to ``x``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    concat,
    exp,
    explode,
    explode_outer,
    floor,
    isnull,
    length,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallybook.llm.corpus import text_or_empty

# Hex digits of the hash stored per sample. Distinct samples collide with probability 1 in 65,536.
SAMPLE_DIGITS = 4
_SAMPLE_BITS = 4 * SAMPLE_DIGITS

# The minimum rank is exponential with rate equal to the text's total weight, so it exceeds this limit divided by that
# weight once in e^20 samples, 7,000 times rarer than a hash collision. Terms guaranteed to rank higher are pruned.
_RANK_LIMIT = 20.0

# Ranks are compared as 1 - exp(-rank), with this many bits of precision. At level 0 that value is simply uniform.
_RANK_BITS = 63 - _SAMPLE_BITS


def compute_fingerprints(
    docs: DataFrame, samples: int = 64, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` of each ``text``, made of ``samples`` groups of four hex digits.

    A fingerprint depends only on its text, ``samples`` and ``seed``, so it is comparable across corpora. Texts are
    never truncated, and word order is ignored. Texts without words, including nulls, share one dedicated fingerprint.
    Rank ties are broken by term hash. Rows with the same keys and text are deduplicated, including those with null
    keys. Other columns are ignored, and empty input gives empty output.

    Terms are aggregated map-side, so only the final samples are shuffled.
    """
    key_cols = [F.col(name).alias(f"key_{i}") for i, name in enumerate(keys)]
    texts = docs.select(
        *key_cols,
        xxhash64(text_or_empty()).alias("text_hash"),
        _group_word_occurrences(text_or_empty()).alias("runs"),
    )
    key_cols = texts.columns[:-1]

    word = substring_index("run", " ", 1)
    terms = texts.select(
        *key_cols, size("runs").alias("term_count"), explode_outer("runs").alias("run")
    ).withColumns(
        {
            "term": xxhash64(lit(seed), word),
            "count": octet_length("run") / (octet_length(word) + 1),
        }
    )

    # Every term is a candidate at level 0. This is safe because a higher true level always gives it a lower rank.
    def build_candidate(sample_index: int) -> Column:
        level_0_draw = _pack_rank_and_identity(
            _random_bits(lit(sample_index), 0), F.col("term")
        )
        # Spark generates faster code for ``if`` than for ``when``.
        higher_level_draw = call_function(
            "if", F.col("sample") == sample_index, F.col("draw"), lit(None)
        )
        return call_function("if", isnull("sample"), level_0_draw, higher_level_draw)

    candidates = _expand_higher_levels(terms, samples)
    min_draws = candidates.groupBy(*key_cols).agg(
        *(F.min(build_candidate(n)).alias(f"s{n}") for n in range(samples))
    )
    sample_values = array(*min_draws.columns[len(key_cols) :])
    hex_samples = transform(
        sample_values,
        lambda value: lpad(F.hex(_low_sample_bits(value)), SAMPLE_DIGITS, "0"),
    )
    output_keys = (
        F.col(internal_name).alias(name) for internal_name, name in zip(key_cols, keys)
    )
    return min_draws.select(
        *output_keys, lower(array_join(hex_samples, "")).alias("fingerprint")
    )


def estimate_similarity(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints. Standard error is at most 0.5 / sqrt(samples)."""
    left_samples, right_samples = (
        regexp_extract_all(col, lit("." * SAMPLE_DIGITS), 0)
        for col in (fingerprint, other)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda left, right: left == right), False
    )
    return array_size(matches) * SAMPLE_DIGITS / length(fingerprint)


def _group_word_occurrences(text: Column) -> Column:
    """Return one string per distinct word, holding all its occurrences, each followed by a space.

    A text without words yields the empty word. Sorting within the row allows words to be counted without a shuffle.
    """
    words = sort_array(array_remove(split(lower(text), r"\s"), ""))
    return regexp_extract_all(
        concat(array_join(words, " "), lit(" ")), lit(r"([^ ]*+ )\1*+"), 0
    )


def _expand_higher_levels(terms: DataFrame, samples: int) -> DataFrame:
    """Emit each term with a null ``sample``, plus a ``draw`` row per sample where it may rank lowest above level 0."""
    is_repeated = F.col("count") > 1
    weight = F.col("weight")
    sample = F.col("sample")
    sample_indices = when(is_repeated, lit([None, *range(samples)])).otherwise(
        array(lit(None).cast("int"))
    )
    u_x, u_y, u_z = (
        (_random_bits(sample, stream) + 0.5) * 2.0**-_RANK_BITS for stream in range(3)
    )
    exponential_draws = {"x": -log(1 - u_x), "y": -log(1 - u_y), "z": -log(u_z)}

    # A level above 0 requires y <= (weight - 1) x, and its rank is at least x exp(-z) / weight. Both checks use
    # u <= -ln(1 - u) <= u / (1 - u). Every weight is at least 1, so the term count is a lower bound on total weight.
    may_exceed_level_0 = u_y * (1 - u_x) <= (weight - 1) * u_x
    may_have_min_rank = u_x * u_z * F.col("term_count") < _RANK_LIMIT * weight

    x, y, z, r, level = map(F.col, ("x", "y", "z", "r", "level"))
    rank = floor((1 - exp(-x * exp(-r * level))) * 2.0**_RANK_BITS)
    return (
        terms.withColumn("weight", when(is_repeated, 1 + log("count")))
        .withColumn("log_weight", log(weight))
        .withColumn("sample", explode(sample_indices))
        .filter(sample.isNull() | (may_have_min_rank & may_exceed_level_0))
        .withColumns(
            {
                name: when(sample.isNotNull(), value)
                for name, value in exponential_draws.items()
            }
        )
        .withColumn("r", log(1 + y / x) + z)
        .withColumn("level", floor((F.col("log_weight") + z) / r))
        .withColumn(
            "draw",
            when(level > 0, _pack_rank_and_identity(rank, xxhash64("term", level))),
        )
    )


def _random_bits(sample: Column, stream: int) -> Column:
    """Return ``_RANK_BITS`` pseudo-random bits for a term and sample, from one of three streams."""
    return shiftrightunsigned(
        xxhash64(F.col("term").bitwiseXOR(3 * sample + stream)), 64 - _RANK_BITS
    )


def _pack_rank_and_identity(rank: Column, identity: Column) -> Column:
    """Pack ``rank`` and the low bits of ``identity`` stored in a fingerprint into one integer that sorts by rank."""
    return shiftleft(rank, _SAMPLE_BITS).bitwiseOR(_low_sample_bits(identity))


def _low_sample_bits(value: Column) -> Column:
    return value.bitwiseAND((1 << _SAMPLE_BITS) - 1)
