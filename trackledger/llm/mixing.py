"""Mix sources to target weights, interleaved so that every contiguous range of the mix approximates those weights.

Each source is a token stream: its documents are reshuffled every epoch, concatenated and split into fixed-size
blocks. A van der Corput sequence assigns a source to each slot of the mix, and a source's n-th slot holds its n-th
block. After any number of slots, each source deviates from its target share by only O(log n) blocks, compared with
O(sqrt n) for random sampling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackledger.llm.frames import (
    DOCUMENT_KEY_COLS,
    document_key,
    restore_doc_id,
    pack_row,
    store,
    text_or_empty,
    unpack_row,
    split_words,
)
from trackledger.llm.ranges import PrefixSums
from trackledger.operators.ranking import newest

# Bin size that turns the range join of points to sources into an equi-join. It also splits large sources across keys.
_CELLS_PER_RANGE = 256


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target``."""

    sources: DataFrame
    _rows: DataFrame
    _ledger: DataFrame
    _pieces: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document spans to load: ``tokens`` tokens from ``first_token``, placed at ``offset`` in ``slot``."""
        doc_id = restore_doc_id("doc").alias("doc_id")
        return self._pieces.select(
            "slot", "offset", "source", doc_id, "epoch", "first_token", "tokens"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, sampled token count including repeats (``taken``) and source statistics."""
        sampled_tokens = self._pieces.groupBy("entry").agg(
            F.sum("tokens").alias("taken")
        )
        return _join_sources(
            self._ledger.join(sampled_tokens, "entry", "left"), self.sources
        ).select(
            restore_doc_id("doc").alias("doc_id"),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the full input rows in mix order, once for each time they are sampled.

        A document truncated by its source's quota is included if at least half of its tokens are sampled.
        """
        samples = (
            self._pieces.groupBy("entry", "epoch", "size", *DOCUMENT_KEY_COLS)
            .agg(
                F.min(F.struct("slot", "offset")).alias("start"),
                F.sum("tokens").alias("tokens"),
            )
            .filter("2 * tokens >= size")
        )
        unique_rows = newest(
            self._rows.select("row", *DOCUMENT_KEY_COLS), DOCUMENT_KEY_COLS, ["doc"]
        )
        return unpack_row(unique_rows.join(samples, DOCUMENT_KEY_COLS).orderBy("start"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``share`` times the total token count. ``tokens`` is the count per document (default: word count).

    ``weights`` is either a mapping from source to weight, with 0 for unlisted sources, or a sequence assigned
    round-robin to sources sorted by name, nulls last. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the others by weight. Each source contributes exactly its target, rounded to a whole token.

    Null is a valid source. Null or empty text has no tokens and is never sampled; long text spans multiple blocks.
    Every row counts, even with a null or duplicate id, and rows with the same id, source and text are
    interchangeable. Empty input produces an empty mix. The result is deterministic for the same rows and ``seed``.
    """
    if share < 0 or max_epochs < 1 or block_tokens < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_tokens must be at least 1"
        )
    text = text_or_empty(text_col)
    source = F.col(source_col).cast("string")
    token_count = F.greatest(
        F.size(split_words(text)) if tokens is None else tokens, F.lit(0)
    ).cast("bigint")
    rows = pack_row(
        docs, **document_key(id_col, text, source), source=source, size=token_count
    )
    doc_metadata = store(
        rows.drop("row").withColumn("entry", F.monotonically_increasing_id())
    )

    source_sizes = (
        doc_metadata.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _lookup_source_weight(weights))
    )
    sources = store(
        _with_layout(_with_targets(source_sizes, share, max_epochs), block_tokens)
    )
    spans = _split_into_blocks(doc_metadata, sources, block_tokens, seed).join(
        _build_schedule(sources), ["source_no", "block"]
    )
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        rows,
        doc_metadata,
        spans,
    )


def _source_order_window():
    return Window.orderBy(F.asc_nulls_last("source"))


def _lookup_source_weight(
    weights: Mapping[str | None, float] | Sequence[float],
) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if not isinstance(weights, Mapping):
        return F.get(
            F.lit(values),
            (F.row_number().over(_source_order_window()) - 1) % len(values),
        )
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in zip(weights, values)
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` token count using single-pass water-filling.

    Sort sources by capacity per unit weight. For each source, compute the level (tokens per unit weight) that results
    if all preceding sources are exhausted and the others split the remaining budget. No candidate exceeds the true
    level and one equals it, so take the maximum.
    """
    capacity = F.col("source_size") * max_epochs
    exhaustion_order = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    full_window = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_tokens = F.sum("source_size").over(full_window) * float(
        share
    ) - F.coalesce(F.sum(capacity).over(preceding_window), F.lit(0))
    remaining_weight = F.sum("weight").over(full_window) - F.coalesce(
        F.sum("weight").over(preceding_window), F.lit(0)
    )
    levels = sources.withColumn(
        "level",
        F.when(
            F.col("weight") > 0, F.try_divide(remaining_tokens, remaining_weight)
        ).otherwise(0),
    )
    return levels.withColumn(
        "target", F.least(capacity, F.col("weight") * F.max("level").over(full_window))
    ).drop("level")


def _with_layout(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Add each source's token quota, epoch and block counts, and start offsets in the concatenation of all sources."""
    cumulative_window = _source_order_window().rowsBetween(Window.unboundedPreceding, 0)
    stream_tokens = F.col("epochs") * F.col("source_size")
    return (
        sources.withColumn("quota", F.round("target").cast("bigint"))
        .withColumn(
            "epochs", F.expr("(quota + source_size - 1) DIV greatest(source_size, 1)")
        )
        .withColumn("epochs", F.greatest("epochs", F.lit(0)))
        .withColumn(
            "blocks", F.expr(f"(quota + {block_tokens - 1:d}) DIV {block_tokens:d}")
        )
        .withColumn("source_no", F.row_number().over(_source_order_window()))
        .withColumn(
            "first_cell", F.sum("blocks").over(cumulative_window) - F.col("blocks")
        )
        .withColumn(
            "stream_start", F.sum(stream_tokens).over(cumulative_window) - stream_tokens
        )
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Null-safe join on ``source``. As ``sources`` is stored, Spark broadcasts it if small or else splits skewed keys."""
    return df.join(
        sources.withColumnRenamed("source", "name"), F.expr("source <=> name")
    ).drop("name")


def _split_into_blocks(
    doc_metadata: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source's stream, up to its quota."""
    doc_epochs = (
        _join_sources(doc_metadata.filter("size > 0"), sources.filter("quota > 0"))
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("epochs").cast("int") - 1))
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *DOCUMENT_KEY_COLS))
        .withColumn("key", F.struct("source_no", "epoch", "draw", "entry"))
    )
    return (
        PrefixSums(doc_epochs)
        .attach(doc_epochs)
        .withColumn("start", F.col("size_before") - F.col("stream_start"))
        .filter("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(start DIV {block_tokens:d}, (stop - 1) DIV {block_tokens:d}))"
            ),
        )
        .withColumn("from", F.greatest("start", F.col("block") * block_tokens))
        .withColumn("offset", F.col("from") % block_tokens)
        .withColumn("first_token", F.col("from") - F.col("start"))
        .withColumn(
            "tokens",
            F.least("stop", (F.col("block") + 1) * block_tokens) - F.col("from"),
        )
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each zero-based ``slot`` a source and a ``block``, which is its rank among that source's slots.

    The first 2**num_bits van der Corput points cover each of 2**num_bits equal cells exactly once: point n maps to
    the cell whose index is the bit reversal of n. The cumulative weights allocate each source one cell per block, and
    points beyond the last source are skipped.
    """
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(num_slots - 1, 1).bit_length()
    cell = sum(
        F.shiftleft(F.getbit("id", F.lit(bit)).cast("bigint"), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    points = sources.sparkSession.range(1 << num_bits).withColumn("cell", cell)
    intervals = sources.filter("blocks > 0").selectExpr(
        "source_no",
        "first_cell AS low",
        "first_cell + blocks AS high",
        f"explode(sequence(first_cell DIV {_CELLS_PER_RANGE}, (first_cell + blocks - 1) DIV {_CELLS_PER_RANGE}))"
        " AS stretch",
    )
    matched_points = points.join(
        intervals,
        F.expr(
            f"cell DIV {_CELLS_PER_RANGE} = stretch AND low <= cell AND cell < high"
        ),
    )
    return matched_points.select(
        _count_earlier_points_below(F.lit(num_slots), num_bits).alias("slot"),
        "source_no",
        (
            _count_earlier_points_below(F.col("high"), num_bits)
            - _count_earlier_points_below(F.col("low"), num_bits)
        ).alias("block"),
    )


def _count_earlier_points_below(bound: Column, num_bits: int) -> Column:
    """Count the points before point ``id`` whose cell is below ``bound``. This ranks the slots without a sort.

    For each set bit of ``id``, the points that first differ from it at that bit map to evenly spaced cells.
    """

    def count_at_stride(power: int) -> Column:
        first_cell = F.col("cell") % (1 << power - 1)
        return F.getbit("id", F.lit(num_bits - power)) * F.shiftright(
            bound - first_cell + ((1 << power) - 1), power
        )

    return sum(count_at_stride(power) for power in range(1, num_bits + 1))
