"""Remove near-duplicate lines across a corpus, such as notices that differ only in a date or name.

1. Deduplicate identical lines, keeping the first occurrence.
2. Compute a MinHash signature over each line's character shingles. Lines with a matching band share an LSH bucket.
3. Use the rest of the signature to filter out chance collisions before fetching any text.
4. Compare each bucket's lines (its followers) with its leader, the most frequent line. This resolves a family of
   variants with one comparison per line.
5. For lines that remain unconnected, generate candidate pairs by prefix filtering on their shingle diffs against the
   leader. Pairs with no diff in common are never enumerated.
6. Link only pairs whose exact Jaccard similarity meets the threshold. Group them into connected components with
   union-find and keep the first line of each component.

All steps are DataFrame operations, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackledger.llm.buckets import find_bucket_collisions
from trackledger.llm.frames import (
    DOCUMENT_KEY_COLS,
    Workspace,
    configured,
    document_key,
    bind_once,
    pack_row,
    store,
    text_or_empty,
    unpack_row,
)
from trackledger.llm.minhash import (
    compute_shingle_diffs,
    hash_half_bands,
    compute_signatures,
)
from trackledger.operators.graphs import connected_components
from trackledger.settings import HOT_KEY_ROWS

_PLACE = [*DOCUMENT_KEY_COLS, "line_no"]
_DIGEST = ["high", "low"]
_FOLLOWER = ["leader", "line"]
_IDS_PER_TASK = 1 << 33
_LEAST_SIGNED_BANDS = 16
_RELATED_HALVES = 6
_LEADER_SALTS = 64
_BLOCK_LINES = 128
_ROUNDING = 1e-9
_WHITE_SPACE = " \t\n\v\f\r"
# Hashes rarely repeat, so Parquet would build a dictionary only to fall back to plain encoding.
_PLAIN_HASHES = {
    f"parquet.enable.dictionary#{name}.list.element": "false"
    for name in ("halves", "own")
}


@dataclass(frozen=True)
class SimilarityConfig:
    """Lines are similar if the Jaccard similarity of their ``shingle_chars``-character shingles meets ``threshold``.

    LSH generates candidate pairs from ``bands`` bands of ``rows`` hashes each; see ``recall``. False positives are more
    common in a larger corpus but only affect run time. Increase both ``rows`` and ``bands`` to keep them rare.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 16
    rows: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all counts at least 1"
            )

    def recall(self, similarity: float) -> float:
        """Return the bucket collision probability at this similarity: by default 0.992 at 0.8, 0.99999 at 0.9."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def remove_fuzzy_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_lines``, ``removed_lines`` (zero-based line numbers) and ``kept_text`` (the text without those lines).

    Lines are split on line feeds and compared without normalisation. In each connected component of identical or
    similar lines, the first line of the document with the smallest id is kept. A line shorter than the shingle size
    is treated as a single shingle.

    Blank lines are always kept. Null text is treated as empty, and long lines are not truncated. Null ids sort first.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and all get the same result. Empty input produces empty output.
    """
    text = text_or_empty(text_col)
    rows = pack_row(docs, **document_key(id_col, text), text=text)
    with Workspace(docs.sparkSession) as workspace, configured(
        docs.sparkSession, _PLAIN_HASHES
    ):
        lines = _compute_band_hashes(
            _deduplicate_lines(rows).select(*_DIGEST, "first.*", "copies"),
            similarity,
            workspace,
        )
        candidate_pairs = _assign_bucket_leaders(
            _find_shared_buckets(lines, similarity.bands, workspace), lines, workspace
        )
        candidate_lines = workspace.keep(
            _select_candidate_lines(lines, candidate_pairs)
        )
        followers = workspace.keep(
            _filter_by_band_overlap(candidate_pairs, candidate_lines, workspace)
        )
        positions = workspace.keep(
            _select_candidate_lines(candidate_lines, followers).select("line", *_PLACE)
        )
        components = connected_components(
            _find_similar_pairs(
                followers,
                workspace.keep(_texts(rows, positions)),
                similarity,
                workspace,
            )
        )
        members = workspace.keep(
            positions.join(components.selectExpr("node AS line", "least"), "line")
        )
        retained_lines = store(_get_retained_lines(lines, members))

    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    nonblank_line_numbers = F.array_compact(
        F.transform("lines", lambda line, line_no: F.when(_has_word(line), line_no))
    )
    annotated = (
        rows.join(retained_lines, DOCUMENT_KEY_COLS, "left")
        .withColumn("lines", _split_lines())
        .withColumn(
            "removed_lines",
            F.array_except(nonblank_line_numbers, F.coalesce("staying", F.array())),
        )
    )
    output_lines = F.transform(
        F.array_except(line_numbers, "removed_lines"),
        lambda line_no: F.col("lines")[line_no],
    )
    return unpack_row(
        annotated,
        "removed_lines",
        n_lines=F.size("lines"),
        kept_text=F.array_join(output_lines, "\n"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITE_SPACE)) != ""


def _get_retained_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Collect the line numbers of distinct lines per document, excluding all but the first line of each component."""
    first_lines = (
        members.groupBy("least")
        .agg(F.min(F.struct(*_PLACE)).alias("first"))
        .select("first.*")
    )
    duplicates = members.join(first_lines, _PLACE, "left_anti").selectExpr(
        *DOCUMENT_KEY_COLS, "line_no AS later"
    )
    line_numbers = lines.select(*_PLACE).unionByName(
        duplicates, allowMissingColumns=True
    )
    retained = F.array_except(F.collect_list("line_no"), F.collect_list("later"))
    # Repartition first: a document's lines are scattered, so map-side aggregation would build single-element lists.
    return (
        line_numbers.repartition(*DOCUMENT_KEY_COLS)
        .groupBy(*DOCUMENT_KEY_COLS)
        .agg(retained.alias("staying"))
    )


def _deduplicate_lines(rows: DataFrame) -> DataFrame:
    """Deduplicate non-blank lines by 128-bit digest, returning the ``first`` occurrence and number of ``copies``."""
    lines = rows.select(
        *DOCUMENT_KEY_COLS, F.posexplode(_split_lines()).alias("line_no", "text")
    ).filter(_has_word(F.col("text")))
    return lines.groupBy(
        F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")
    ).agg(F.min(F.struct(*_PLACE, "text")).alias("first"), F.count("*").alias("copies"))


def _compute_band_hashes(
    lines: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Assign ``line`` ids and replace ``text`` with half-band hashes. A band's two ``halves`` form its bucket key."""
    bands = max(similarity.bands, _LEAST_SIGNED_BANDS)
    rows = similarity.rows
    signatures = compute_signatures(
        lines, _DIGEST, similarity.shingle_chars, bands * rows
    )
    half_band_hashes = hash_half_bands(bands, rows)
    line_id = F.monotonically_increasing_id()
    # Binning must run in one codegen stage. Fusing in the wider next step would make the code too large to optimise.
    with configured(
        lines.sparkSession, {"spark.sql.codegen.maxFields": len(signatures.columns)}
    ):
        stored = workspace.keep(
            signatures.select(
                *_PLACE,
                "copies",
                half_band_hashes.alias("halves"),
                line_id.alias("line"),
            )
        )
    # Interleave the per-task id ranges to close the large gaps between them, so line ids need fewer bits.
    num_tasks = (stored.agg(F.max("line")).first()[0] or 0) // _IDS_PER_TASK + 1
    return stored.withColumn(
        "line",
        F.expr(f"line % {_IDS_PER_TASK} * {num_tasks} + line DIV {_IDS_PER_TASK}"),
    )


def _find_similar_pairs(
    followers: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting all similar lines that share a bucket."""
    leader_comparisons = workspace.keep(
        _compare(followers, "leader", texts, similarity)
    )
    unresolved = _find_unresolved_followers(
        leader_comparisons.filter("has_peers").drop("has_peers"), workspace
    )
    peer_candidates = workspace.keep(
        _find_peer_candidates(
            _recenter_on_consensus(unresolved, workspace), similarity, workspace
        )
    )
    peer_comparisons = _compare(peer_candidates, "other", texts, similarity).select(
        "other", "line", "similar"
    )
    edges = (
        leader_comparisons.select(*_FOLLOWER, "similar")
        .union(peer_comparisons)
        .filter("similar")
    )
    return edges.selectExpr("leader AS a", "line AS b")


def _find_shared_buckets(
    lines: DataFrame, bands: int, workspace: Workspace
) -> DataFrame:
    """Return (``line``, ``bucket``) rows for buckets containing more than one of the stored lines."""
    bucket_keys_sql = ", ".join(
        f"shiftleft(bigint(halves[{2 * band}]), 32) ^ halves[{2 * band + 1}]"
        for band in range(bands)
    )
    bucket_assignments = lines.selectExpr(
        "line", f"explode(array({bucket_keys_sql})) AS bucket"
    )
    num_lines, max_line_id = lines.selectExpr(
        "count(*)", "coalesce(max(line), 0)"
    ).first()
    return find_bucket_collisions(
        bucket_assignments, max_line_id, num_lines * bands, workspace
    )


def _assign_bucket_leaders(
    seats: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Pair each ``line`` with the ``leader`` of each of its buckets. ``has_peers`` flags buckets with other followers."""
    with_counts = seats.join(
        lines.filter("copies > 1").select("line", "copies"), "line", "left"
    )
    # The most frequent line is the leader. Break ties by line id hash so the choice is consistent across bands.
    priority = F.expr(
        f"shiftleft(least(coalesce(copies, 1), {2**30}), 32) + hash(line)"
    )
    bucket_leaders = with_counts.groupBy("bucket").agg(
        F.max_by("line", priority).alias("leader"), F.count("*").alias("lines")
    )
    bucket_leaders = workspace.keep(bucket_leaders.filter("lines > 1"))
    followers = seats.join(bucket_leaders, "bucket").filter("line != leader")
    return workspace.keep(
        followers.groupBy(*_FOLLOWER).agg(F.expr("max(lines) > 2 AS has_peers"))
    )


def _select_candidate_lines(lines: DataFrame, followers: DataFrame) -> DataFrame:
    """Return the lines that appear as a leader or a follower."""
    return lines.join(
        followers.select(F.explode(F.array(*_FOLLOWER)).alias("line")).distinct(),
        "line",
        "left_semi",
    )


def _filter_by_band_overlap(
    followers: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Keep followers that share at least four additional half-band hashes with their leader or peers.

    Chance collisions rarely pass. The false negative rate at the default threshold is about two in a million.
    """
    half_band_hashes = lines.select("line", "halves")
    flagged = workspace.keep(
        followers.join(half_band_hashes.toDF("leader", "leading"), "leader")
        .join(half_band_hashes, "line")
        .withColumn(
            "is_close",
            F.size(F.array_intersect("halves", "leading")) >= _RELATED_HALVES,
        )
        .selectExpr(
            *followers.columns, "is_close", "IF(has_peers, halves, NULL) AS halves"
        )
    )
    # A hash that no peer shares identifies its line, so counting unshared hashes avoids a join back to the lines.
    low_overlap = (
        flagged.selectExpr(
            *_FOLLOWER, "size(halves) AS total", "explode(halves) AS half"
        )
        .groupBy("leader", "total", "half")
        .agg(F.count("*").alias("holders"), F.min("line").alias("line"))
        .filter("holders = 1")
        .groupBy(*_FOLLOWER, "total")
        .count()
        .filter(F.col("total") - F.col("count") < _RELATED_HALVES)
    )
    peer_matches = flagged.filter("has_peers AND NOT is_close").join(
        low_overlap, _FOLLOWER, "left_anti"
    )
    return (
        flagged.filter("is_close").unionByName(peer_matches).select(followers.columns)
    )


def _texts(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Fetch the ``text`` of the given lines from their documents."""
    lines_by_doc = lines.groupBy(*DOCUMENT_KEY_COLS).agg(
        F.collect_list(F.struct("line", "line_no")).alias("wanted")
    )

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line_ref: F.struct(line_ref["line"], all_lines[line_ref["line_no"]]),
        )

    return (
        rows.join(lines_by_doc, DOCUMENT_KEY_COLS)
        .select(F.inline(bind_once(_split_lines(), select_lines)))
        .toDF("line", "text")
        .distinct()
    )


def _compare(
    pairs: DataFrame, partner: str, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare ``line`` with ``partner``, adding a ``similar`` flag, its number of ``shingles`` and its diff (``own``).

    The diff is the symmetric difference of the two shingle sets.
    """
    shingle_chars = similarity.shingle_chars
    threshold = similarity.threshold - _ROUNDING
    text_pairs = pairs.join(texts, "line").join(
        texts.toDF(partner, "partner_text"), partner
    )
    diffs = compute_shingle_diffs(text_pairs, "text", "partner_text", shingle_chars)
    is_similar = (
        F.col("shingles") - F.size("added")
        >= (F.col("shingles") + F.size("lost")) * threshold
    )
    return diffs.select(
        *pairs.columns,
        is_similar.alias("similar"),
        "shingles",
        F.concat("added", "lost").alias("own"),
    )


def _find_unresolved_followers(
    comparisons: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the followers, with their ``family``, of leaders whose followers are not all connected yet.

    Lines similar to the same leader need no direct edge. A line's family is the largest such group it belongs to.
    If a leader belongs to a family, its followers are reassigned to that family's head so they are paired only once.
    """
    leader_matches = comparisons.filter("similar").select("leader", "line")
    family_sizes = workspace.keep(leader_matches.groupBy("leader").count())
    largest_family = F.max_by("leader", F.struct("count", "leader")).alias("family")
    families = (
        leader_matches.join(family_sizes, "leader").groupBy("line").agg(largest_family)
    )
    followers = workspace.keep(
        comparisons.join(families, "line", "left").withColumn(
            "family", F.coalesce("family", "line")
        )
    )
    leaders = followers.groupBy("leader").agg(
        F.expr("min(family) != max(family) AND NOT every(similar) AS is_open")
    )
    family_heads = followers.filter("leader = family").selectExpr(
        "line AS leader", "family AS head", "own AS shift"
    )
    unresolved = followers.join(
        workspace.keep(leaders.filter("is_open").join(family_heads, "leader", "left")),
        "leader",
    )
    return workspace.keep(
        unresolved.withColumns(
            {"leader": F.coalesce("head", "leader"), "own": _rebase_shingle_diffs()}
        )
        .groupBy(*_FOLLOWER, "family", "shingles")
        .agg(F.bool_or("similar").alias("similar"), F.first("own").alias("own"))
    )


def _recenter_on_consensus(followers: DataFrame, workspace: Workspace) -> DataFrame:
    """Rebase the ``own`` diffs onto the shingles most of a leader's followers have, as the leader may be an outlier."""
    follower_counts = followers.groupBy("leader").agg(F.count("*").alias("followers"))
    diff_counts = (
        followers.select("leader", F.explode("own").alias("token"))
        .groupBy("leader", "token")
        .count()
    )
    majority_diffs = (
        diff_counts.filter("count > 1")
        .join(follower_counts, "leader")
        .filter("2 * count > followers")
    )
    shifts = workspace.keep(
        majority_diffs.groupBy("leader").agg(F.collect_list("token").alias("shift"))
    )
    return workspace.keep(
        followers.join(shifts, "leader", "left")
        .withColumn("own", _rebase_shingle_diffs())
        .drop("shift")
    )


def _rebase_shingle_diffs() -> Column:
    """Rebase the ``own`` diff onto a shingle set that differs from the current baseline by ``shift``."""
    return F.expr(
        "coalesce(concat(array_except(own, shift), array_except(shift, own)), own)"
    )


def _find_peer_candidates(
    followers: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return candidate pairs (``other``, ``line``) that, once verified, connect all similar followers of a leader.

    Two lines are similar if the size of their symmetric difference is at most (1 - threshold) / (1 + threshold) times
    the sum of their shingle counts. A line's ``excess`` is the size of its ``own`` diff minus its share of that budget.
    Two followers are therefore similar if and only if the overlap of their diffs is at least their mean excess.

    If that mean is not positive, both are also similar to the follower with the minimum excess, so one pair per line
    connects them. All other pairs must have overlapping diffs.
    """
    threshold = similarity.threshold - _ROUNDING
    excess = F.size("own") - F.col("shingles") * ((1 - threshold) / (1 + threshold))
    scored = workspace.keep(
        _with_closest_follower(followers.withColumn("excess", excess))
    )
    matches_closest = F.expr("excess + closest.excess <= 0")
    star_edges = scored.filter(matches_closest).filter(
        "family != closest.family AND NOT (similar AND closest.similar)"
    )
    # From here on, ``similar`` marks lines connected to the closest follower, which are merged into one family.
    is_connected = matches_closest | F.expr(
        "family = closest.family OR similar AND reaches_leader"
    )
    family = F.when(is_connected, F.col("closest.family")).otherwise(F.col("family"))
    prefixes = workspace.keep(
        _build_prefix_tokens(
            scored.withColumns({"similar": is_connected, "family": family}), threshold
        )
    )
    pairs = star_edges.selectExpr("closest.line AS other", "line").union(
        _join_on_prefix_tokens(prefixes, workspace)
    )
    return pairs.selectExpr(
        "least(other, line) AS other", "greatest(other, line) AS line"
    ).distinct()


def _with_closest_follower(followers: DataFrame) -> DataFrame:
    """Add each leader's number of ``followers``, the ``closest`` one by excess, and whether it ``reaches_leader``."""
    salted = followers.withColumn("salt", F.hash("line") % _LEADER_SALTS)
    leader_window = Window.partitionBy("leader")
    partial_stats = salted.groupBy("leader", "salt").agg(
        F.count("*").alias("followers"),
        F.expr("min(struct(excess, line, family, similar)) AS closest"),
        F.expr("min(excess) FILTER (WHERE similar) AS least_led"),
    )
    agg_funcs = {"followers": F.sum, "closest": F.min, "least_led": F.min}
    leader_stats = partial_stats.withColumns(
        {
            name: agg_func(name).over(leader_window)
            for name, agg_func in agg_funcs.items()
        }
    )
    reaches_leader = F.expr(
        "closest.similar OR (least_led + closest.excess <= 0) IS TRUE"
    )
    return salted.join(
        leader_stats.withColumn("reaches_leader", reaches_leader), ["leader", "salt"]
    ).drop("salt", "least_led")


def _build_prefix_tokens(followers: DataFrame, threshold: float) -> DataFrame:
    """Return a ``line`` and its ``kind`` for each diff shingle that could be the first it shares with a similar line.

    Each line's diff shingles are ordered by ascending frequency among the followers. The overlap of two lines cannot
    exceed the suffix length (``rest``) of either from their first shared shingle (Xiao, Wang, Lin and Yu, "Efficient
    similarity joins for near duplicate detection", 2008). Shingles that occur in exactly the same diffs, such as
    those of a single word, collapse into one ``token``.
    """
    min_overlap_sql = (
        f"size(own) - shingles * {(1 - threshold) / threshold}D AS least_shared"
    )
    changes = followers.selectExpr(
        *_FOLLOWER,
        "followers",
        "family",
        "similar",
        "excess",
        min_overlap_sql,
        "explode(own) AS change",
    )
    suffix_window = Window.partitionBy(*_FOLLOWER).orderBy(F.desc("holders"), "token")
    return (
        _with_change_stats(changes)
        .filter("least_family != greatest_family")
        .withColumn(
            "needed",
            F.expr(
                "greatest((excess + IF(similar, least_apart, least_excess)) / 2, least_shared)"
            ),
        )
        .withColumn("rest", F.count("*").over(suffix_window))
        .filter("rest >= needed")
        .selectExpr(
            *_FOLLOWER, "family", "token", "floor(excess) AS excess", "rest", "similar"
        )
        .distinct()
        .select(
            "line",
            "family",
            F.struct("leader", "token", "excess", "rest", "similar").alias("kind"),
        )
    )


def _with_change_stats(changes: DataFrame) -> DataFrame:
    """Add stats per leader and change with a window, or with a groupBy and join if a hot key could overload a task."""
    key_cols = ["leader", "change"]
    is_hot = F.col("followers") > HOT_KEY_ROWS.of(changes.sparkSession)
    aggregates = {
        "holders": F.count("*"),
        "token": F.bit_xor(F.xxhash64("line")),
        "least_family": F.min("family"),
        "greatest_family": F.max("family"),
        "least_excess": F.min("excess"),
        "least_apart": F.min(F.expr("IF(similar, NULL, excess)")),
    }
    regular_rows = changes.filter(~is_hot)
    hot_rows = changes.filter(is_hot)
    joined = hot_rows.join(
        hot_rows.groupBy(*key_cols).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        ),
        key_cols,
    )
    windowed = regular_rows.withColumns(
        {
            name: expr.over(Window.partitionBy(*key_cols))
            for name, expr in aggregates.items()
        }
    )
    return windowed.unionByName(joined)


def _join_on_prefix_tokens(prefixes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return pairs of unconnected lines that share a prefix token and have long enough suffixes to be similar."""
    # The overlap bound is the same for all lines of a ``kind``, so test it once per pair of these classes.
    num_salts = F.ceil(F.count("*") / _BLOCK_LINES).alias("salts")
    only_family = F.expr(
        "IF(min(family) = max(family), min(family), NULL) AS only_family"
    )
    classes = workspace.keep(prefixes.groupBy("kind").agg(num_salts, only_family))
    block_pairs = workspace.keep(_build_block_pairs(classes))
    block_key = F.expr("struct(kind, pmod(xxhash64(line), salts) AS salt) AS block")
    paired_classes = classes.join(
        block_pairs.select("x_block.kind").union(block_pairs.select("y_block.kind")),
        "kind",
        "left_semi",
    )
    blocks = workspace.keep(
        prefixes.join(paired_classes, "kind").select(block_key, "line", "family")
    )
    x, y = (
        block_pairs.join(
            blocks.withColumnRenamed("block", f"{side}_block"), f"{side}_block"
        )
        for side in "xy"
    )
    pair_filter = "x.family != y.family AND (y.y_block.kind.similar OR x.line < y.line)"
    return (
        x.alias("x")
        .join(y.alias("y"), "meeting")
        .filter(pair_filter)
        .selectExpr("x.line AS other", "y.line")
    )


def _build_block_pairs(classes: DataFrame) -> DataFrame:
    """Pair the salted blocks (``x_block``, ``y_block``) of classes that may match. ``meeting`` is the pair's id."""
    join_condition = """
        x.leader = y.leader AND x.token = y.token AND (x.only_family = y.only_family) IS NOT TRUE
        AND 2 * least(x.rest, y.rest) >= x.excess + y.excess
    """
    classes = classes.select("*", "kind.*")
    return (
        classes.filter("NOT similar")
        .alias("x")
        .join(classes.alias("y"), F.expr(join_condition))
        .selectExpr(
            "x.kind AS x_kind",
            "y.kind AS y_kind",
            "y.salts",
            "explode(sequence(0, x.salts - 1)) AS x_salt",
        )
        .selectExpr("*", "explode(sequence(0, salts - 1)) AS y_salt")
        .selectExpr(
            *(
                f"struct({side}_kind AS kind, {side}_salt AS salt) AS {side}_block"
                for side in "xy"
            )
        )
        .withColumn("meeting", F.monotonically_increasing_id())
    )
