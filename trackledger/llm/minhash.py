"""MinHash signatures and exact set differences of the character shingles of lines, as DataFrame operations."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.llm.frames import bind_once

# Lines never contain a line feed, so it is safe padding for lines shorter than a shingle.
_PAD_CHAR = "\n"
_BYTES_PER_CHAR = 4
_BIN_GROUP_BITS = 3
_NUM_DONOR_BINS = 7


def _encode_fixed_width(text_col: str, shingle_chars: int) -> Column:
    """Pad to at least ``shingle_chars`` characters and encode as UTF-32, which allows random access to shingles."""
    padded = F.when(
        F.substring(text_col, shingle_chars, 1) == "",
        F.rpad(text_col, shingle_chars, _PAD_CHAR),
    ).otherwise(F.col(text_col))
    return F.encode(padded, "UTF-32")


def _starts(encoded: Column, shingle_chars: int) -> Column:
    return F.sequence(
        F.lit(1),
        F.length(encoded) - (_BYTES_PER_CHAR * shingle_chars - 1),
        F.lit(_BYTES_PER_CHAR),
    )


def _extract_shingle(encoded: Column, start: Column, shingle_chars: int) -> Column:
    return F.substring(encoded, start, _BYTES_PER_CHAR * shingle_chars)


def _make_column_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]


def compute_signatures(
    lines: DataFrame,
    key_cols: Sequence[str],
    shingle_chars: int,
    num_bins: int,
    *seeds: Column,
) -> DataFrame:
    """Replace ``text`` with ``num_bins`` columns ``minhash_0``, ``minhash_1``, etc. Rows must be unique by ``key_cols``.

    Given the same ``seeds``, two lines match on each value with probability equal to their Jaccard similarity. Each
    shingle is assigned to one bin, which keeps its minimum hash (one-permutation hashing), so a shingle is hashed once
    rather than once per signature value. Input already partitioned by ``key_cols`` is not shuffled.
    """
    passthrough_cols = lines.drop("text").columns
    bin_cols = _make_column_names("bin", num_bins)
    encoded = F.col("encoded")
    passthrough_aggs = (
        f"max({name}) FILTER (WHERE start = 1) AS {name}"
        for name in passthrough_cols
        if name not in key_cols
    )
    # Adjacent bins share their first predicate, so the generated code can skip a whole group (``shelf``) at once.
    bin_filters = (
        f"shelf = {i >> _BIN_GROUP_BITS} AND bin = {i}" for i in range(num_bins)
    )
    min_aggs = (
        f"min(value) FILTER (WHERE {bin_filter}) AS {name}"
        for bin_filter, name in zip(bin_filters, bin_cols)
    )
    binned = (
        lines.select(
            *passthrough_cols,
            _encode_fixed_width("text", shingle_chars).alias("encoded"),
        )
        .withColumn("start", F.explode(_starts(encoded, shingle_chars)))
        .withColumn(
            "hash",
            F.xxhash64(
                *seeds, _extract_shingle(encoded, F.col("start"), shingle_chars)
            ),
        )
        .selectExpr(
            "*",
            "int(hash >> 32) AS value",
            f"int(((hash & {2**32 - 1}) * {num_bins}) >> 32) AS bin",
        )
        .withColumn("shelf", F.shiftright("bin", _BIN_GROUP_BITS))
        .groupBy(*key_cols)
        .agg(*map(F.expr, (*passthrough_aggs, *min_aggs)))
    )
    return _densify_bins(binned, passthrough_cols, bin_cols)


def _densify_bins(
    binned: DataFrame, passthrough_cols: list[str], bin_cols: list[str]
) -> DataFrame:
    """Fill each empty bin from its first non-empty donor bin. The probe order is per bin and the same for all lines.

    See Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017. Probing a few small pools of
    bins gives the same coverage as probing many bins directly, with much less generated code.
    """
    rng = random.Random(0)
    pool_cols = _make_column_names("pool", len(bin_cols))
    minhash_cols = _make_column_names("minhash", len(bin_cols))

    def sample_donors(col_names: list[str]) -> list[str]:
        permutations = (
            sorted(col_names, key=lambda _: rng.random())
            for _ in range(_NUM_DONOR_BINS)
        )
        return [", ".join(donors) for donors in zip(*permutations)]

    pool_exprs = [
        f"coalesce({donors}) AS {pool_col}"
        for donors, pool_col in zip(sample_donors(bin_cols), pool_cols)
    ]
    minhash_exprs = [
        f"coalesce({bin_col}, {donors}, least) AS {name}"
        for bin_col, donors, name in zip(
            bin_cols, sample_donors(pool_cols), minhash_cols
        )
    ]
    return binned.selectExpr(
        "*", *pool_exprs, f"least({', '.join(bin_cols)}, NULL) AS least"
    ).selectExpr(*passthrough_cols, *minhash_exprs)


def hash_half_bands(bands: int, rows_per_band: int) -> Column:
    """Return an array with a 32-bit hash of each half of each band in the output of ``compute_signatures``."""
    minhash_cols = _make_column_names("minhash", bands * rows_per_band)
    bounds = [
        band * rows_per_band + offset
        for band in range(bands)
        for offset in (0, rows_per_band // 2)
    ] + [len(minhash_cols)]
    hash_args = (
        ", ".join([str(i), *minhash_cols[bounds[i] : bounds[i + 1]]])
        for i in range(2 * bands)
    )
    return F.array(*(F.expr(f"hash({args})") for args in hash_args))


def compute_shingle_diffs(
    pairs: DataFrame, text_col: str, other_col: str, shingle_chars: int
) -> DataFrame:
    """Replace two text columns with their shingle set differences.

    ``shingles`` is the distinct shingle count of ``text_col``. ``added`` holds the hashes of shingles found only in
    ``text_col``, and ``lost`` those found only in ``other_col``.
    """

    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            _starts(encoded, shingle_chars),
            lambda start: F.xxhash64(_extract_shingle(encoded, start, shingle_chars)),
        )

    passthrough_cols = pairs.drop(text_col, other_col).columns
    sentinel = "xxhash64('')"
    diff_fields_sql = "cut - 1 AS shingles, array_except(mine, theirs) AS added, slice(joint, cut + 1, size(theirs)) AS lost"
    return (
        pairs.withColumn(
            "mine",
            bind_once(_encode_fixed_width(text_col, shingle_chars), hash_shingles),
        )
        .withColumn(
            "theirs",
            bind_once(_encode_fixed_width(other_col, shingle_chars), hash_shingles),
        )
        # One array_distinct yields the first text's shingles, then a sentinel, then those unique to the other text.
        .withColumn(
            "joint", F.expr(f"array_distinct(concat(mine, array({sentinel}), theirs))")
        )
        .withColumn("cut", F.expr(f"int(array_position(joint, {sentinel}))"))
        # The generator blocks predicate pushdown, which would recompute the shingle hashes.
        .selectExpr(*passthrough_cols, f"inline(array(struct({diff_fields_sql})))")
    )
