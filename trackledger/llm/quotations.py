"""Convert email-style threads with ``>`` quoting into chats in reply order, with quotes removed.

Quotes duplicate text that a model should see only once, but they are also the only record of which message is being
replied to. They are therefore matched to their source messages before being removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.llm.frames import Workspace, bind_once, project, store, text_or_empty
from trackledger.operators.ordering import (
    KeyedWindow,
    apply_with_skew_handling,
    with_lag_and_lead,
)
from trackledger.operators.ranking import top_n_per_key

CHATML_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"

_MESSAGE_KEY_COLS = ["thread", "place"]
_PASSAGE_COLS = ("own_passages", "quoted_passages")
_QUOTE_PREFIX_PATTERN = r"^ {0,3}>[> \t]*"
_ATTRIBUTION_PATTERN = r"\b(wrote|writes|said|schrieb|a écrit|escribió) ?:\s*$"
_SENTENCE_BREAK_PATTERN = r"(?<=[.!?…。])\s+"
_DEFAULT_ROLE = "unknown"


def link_replies(
    messages: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per message: ``conv_id``, ``turn``, ``role``, ``text`` without quotes and its thread position.

    Quoted lines and sentences are compared ignoring case and punctuation, so partial and rewrapped quotes still
    match. A quote's source is the first message in the conversation that contains it unquoted, provided that message
    is earlier. A message's parent is the source of its least nested matched quote, with ties broken by the amount
    quoted, then by recency. ``quote_level`` is that quote's nesting depth. If no quote matches, it is null and the
    parent is the previous message. Attribution lines such as "Ann wrote:" are removed with the quote they precede.

    ``reply_to`` is the parent's turn and ``depth`` is the distance from the root message. ``position`` is the
    zero-based reply order: a pre-order traversal of the reply tree, visiting the oldest reply first.

    Null and quote-only texts become empty; long texts are not truncated. Messages with a null conversation ID form
    one conversation. Null turns sort first, and ties on turn are broken by role and text hash. Duplicate rows are
    dropped, other columns are ignored, and empty input produces empty output.
    """
    input_df = project(
        messages,
        conv_id=F.col(conversation_col),
        turn=F.col(turn_col),
        role=F.col(role_col),
        text=text_or_empty(text_col),
    )
    with Workspace(messages.sparkSession) as workspace:
        parsed_df = workspace.keep(
            input_df.select(
                F.monotonically_increasing_id().alias("entry"),
                F.to_json(F.struct("conv_id")).alias("thread"),
                "conv_id",
                "turn",
                "role",
                F.xxhash64("text").alias("digest"),
                F.inline(
                    F.transform(
                        F.array(_parse_quote_levels(F.col("text"))), _extract_passages
                    )
                ),
            )
        )
        numbered_df = workspace.keep(_deduplicate_and_number(parsed_df))
        replies_df = workspace.keep(
            numbered_df.join(
                _find_quoted_parents(parsed_df, numbered_df, workspace),
                _MESSAGE_KEY_COLS,
                "left",
            ).withColumn("parent", F.coalesce("parent", F.col("place") - 1))
        )
        parents_df = numbered_df.selectExpr(
            "thread", "place AS parent", "turn AS reply_to"
        )
        positions_df = (
            workspace.keep(
                replies_df.drop("turn").join(parents_df, ["thread", "parent"], "left")
            )
            .join(
                _compute_reply_order(
                    replies_df.select(*_MESSAGE_KEY_COLS, "parent"), workspace
                ),
                _MESSAGE_KEY_COLS,
                "left",
            )
            .withColumns(
                {
                    name: F.coalesce(name, F.col("place") - 1)
                    for name in ("position", "depth")
                }
            )
        )
        linked_df = parsed_df.join(positions_df, "entry")
        return store(
            linked_df.select(
                "conv_id",
                "turn",
                "role",
                "text",
                "reply_to",
                "quote_level",
                "depth",
                "position",
            )
        )


def format_chats(
    linked_df: DataFrame, messages_per_part: int = 256, template: str = CHATML_TEMPLATE
) -> DataFrame:
    """Aggregate the output of ``link_replies`` into one row per ``conv_id`` and zero-based ``part``.

    ``messages`` lists the messages in reply order, and ``chat`` renders their roles and texts with ``template``,
    skipping empty messages. Conversations longer than ``messages_per_part`` are split into parts, so row size does
    not grow with conversation length. A null role is rendered as "unknown".
    """
    if messages_per_part < 1:
        raise ValueError("messages_per_part must be at least 1")

    def format_message(message: Column) -> Column:
        return F.format_string(
            template, F.coalesce(message["role"], F.lit(_DEFAULT_ROLE)), message["text"]
        )

    message_struct = F.struct(
        "position", "turn", "reply_to", "quote_level", "depth", "role", "text"
    )
    non_empty_messages = F.filter("messages", lambda message: message["text"] != "")
    return (
        linked_df.groupBy(
            "conv_id", F.expr(f"position DIV {messages_per_part:d}").alias("part")
        )
        .agg(F.sort_array(F.collect_list(message_struct)).alias("messages"))
        .withColumn(
            "chat", F.array_join(F.transform(non_empty_messages, format_message), "")
        )
    )


def _parse_quote_levels(text: Column) -> Column:
    """Parse lines into a quote ``level`` (0 if unquoted) and ``text`` without the prefix, dropping attributions."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("text"),
        )

    def remove_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.get(lines, i + 1)
            quoted = F.when(
                F.trim(next_line["text"]) == "", F.get(lines, i + 2)
            ).otherwise(next_line)
            return F.coalesce(quoted["level"] > line["level"], F.lit(False)) & line[
                "text"
            ].rlike(_ATTRIBUTION_PATTERN)

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    return bind_once(
        F.transform(F.split(text, r"\r?\n"), parse_line), remove_attributions
    )


def _extract_passages(lines: Column) -> Column:
    """Extract the unquoted ``text`` and hashed passages, unquoted and quoted: lines, and sentences across lines."""

    def is_same_paragraph(left: Column, right: Column) -> Column:
        both_non_blank = (F.trim(left["text"]) != "") & (F.trim(right["text"]) != "")
        return F.coalesce(
            both_non_blank & (left["level"] == right["level"]), F.lit(False)
        )

    def split_sentences(start: Column, end: Column) -> Column:
        paragraph = F.array_join(
            F.transform(F.sequence(start, end), lambda i: lines[i]["text"]), " "
        )
        level = lines[start]["level"].alias("level")
        return F.transform(
            F.split(paragraph, _SENTENCE_BREAK_PATTERN),
            lambda text: F.struct(level, text.alias("text")),
        )

    def hash_passage(passage: Column) -> Column:
        def build_struct(normalized: Column) -> Column:
            level = passage["level"].alias("level")
            return F.struct(
                level,
                F.xxhash64(normalized).alias("hash"),
                F.length(normalized).alias("chars"),
            )

        return bind_once(
            F.lower(F.regexp_replace(passage["text"], r"[^\p{L}\p{N}]+", "")),
            build_struct,
        )

    line_indices = F.sequence(F.lit(0), F.size(lines) - 1)
    paragraph_starts = F.filter(
        line_indices, lambda i: ~is_same_paragraph(F.get(lines, i - 1), lines[i])
    )
    paragraph_ends = F.filter(
        line_indices, lambda i: ~is_same_paragraph(lines[i], F.get(lines, i + 1))
    )
    raw_passages = F.concat(
        lines, F.flatten(F.zip_with(paragraph_starts, paragraph_ends, split_sentences))
    )
    unquoted_text = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["text"], "\n"
    )

    def build_result(passages: Column) -> Column:
        return F.struct(
            F.btrim(
                F.regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), F.lit("\n")
            ).alias("text"),
            F.filter(passages, lambda p: p["level"] == 0).alias("own_passages"),
            F.filter(passages, lambda p: p["level"] > 0).alias("quoted_passages"),
        )

    return bind_once(
        F.filter(F.transform(raw_passages, hash_passage), lambda p: p["chars"] > 0),
        build_result,
    )


def _deduplicate_and_number(parsed_df: DataFrame) -> DataFrame:
    """Keep one ``entry`` per distinct message and assign ``place``, its one-based row number within the thread."""
    window = KeyedWindow(["thread"], ["turn", "role", "digest"])
    deduped_df = parsed_df.groupBy(*window.key, *window.by).agg(
        F.min("entry").alias("entry")
    )
    numbered_df = apply_with_skew_handling(
        deduped_df,
        window,
        lambda df, part_window: part_window.scan(df),
        source=parsed_df,
    )
    return numbered_df.select(*_MESSAGE_KEY_COLS, "entry", "turn")


def _find_quoted_parents(
    parsed_df: DataFrame, numbered_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the ``parent`` and ``quote_level`` of each message with a quote that matches an earlier message.

    Each passage has one source, however many messages contain it, so the join does not fan out.
    """
    unquoted_df, quoted_df = (
        parsed_df.select("entry", name)
        .join(numbered_df, "entry")
        .select("*", F.inline(name))
        for name in _PASSAGE_COLS
    )
    sources_df = unquoted_df.groupBy("thread", "hash").agg(
        F.min("place").alias("parent")
    )
    candidates_df = (
        quoted_df.join(workspace.keep(sources_df), ["thread", "hash"])
        .filter("parent < place")
        .groupBy(*_MESSAGE_KEY_COLS, "parent", F.col("level").alias("quote_level"))
        .agg(F.sum("chars").alias("chars"))
        .withColumnRenamed("place", "message")
    )
    parents_df = top_n_per_key(
        candidates_df,
        ["thread", "message"],
        ["quote_level", F.desc("chars"), F.desc("parent")],
        1,
    )
    return parents_df.selectExpr("thread", "message AS place", "parent", "quote_level")


def _compute_reply_order(replies_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute ``position`` and ``depth`` for messages in branching threads; linear threads are already in order.

    An Euler tour of the reply tree enters and exits each message once. Every step points to its predecessor, and
    pointer doubling computes in O(log n) joins how many messages have been entered so far and how many are still open.
    No task ever holds a whole thread, and each thread leaves the iteration once the pointers span its tour.
    """
    has_branches = F.expr("any(parent != place - 1) AS forks")
    threads_df = replies_df.groupBy("thread").agg(
        F.expr("2 * count(*) AS stops"), has_branches
    )
    branching_df = workspace.keep(threads_df.filter("forks").drop("forks"))
    pending_df = workspace.keep(
        _build_euler_tour(workspace.keep(replies_df.join(branching_df, "thread")))
    )
    done_dfs, jump_distance = [pending_df.limit(0)], 1
    while pending_df is not None:
        jump_distance *= 2
        predecessors_df = pending_df.drop("stops").toDF(
            "thread", "back", "further", "entered_2", "open_2"
        )
        doubled_df = pending_df.filter("back IS NOT NULL").join(
            predecessors_df, ["thread", "back"]
        )
        doubled_df = doubled_df.selectExpr(
            "thread", "stop", "further", "entered + entered_2", "open + open_2", "stops"
        )
        tour_df = pending_df.filter("back IS NULL").union(doubled_df)
        done_df, pending_df = workspace.keep_apart(
            tour_df.withColumn("done", F.col("stops") <= jump_distance), "done"
        )
        done_dfs += [] if done_df is None else [done_df]
    entries_df = reduce(DataFrame.union, done_dfs).filter("stop > 0")
    return entries_df.selectExpr(
        "thread", "stop AS place", "entered - 1 AS position", "open - 1 AS depth"
    )


def _build_euler_tour(replies_df: DataFrame) -> DataFrame:
    """Return each tour step ``stop`` (``place`` on entry, ``-place`` on exit) with its predecessor ``back``."""
    siblings_df = with_lag_and_lead(
        replies_df.withColumnRenamed("place", "own"),
        KeyedWindow(["thread", "parent"], ["own"]),
        ["own"],
    )
    predecessor_expr = "coalesce(-previous.own, nullif(parent, 0)) AS back"
    entries_df = siblings_df.selectExpr(
        "thread",
        "own AS stop",
        predecessor_expr,
        "1L AS entered",
        "1L AS open",
        "stops",
    )
    last_replies_df = (
        replies_df.groupBy("thread", "parent")
        .agg(F.max("place"))
        .toDF(*_MESSAGE_KEY_COLS, "last_reply")
    )
    exits_df = replies_df.join(last_replies_df, _MESSAGE_KEY_COLS, "left")
    return entries_df.union(
        exits_df.selectExpr(
            "thread", "-place", "coalesce(-last_reply, place)", "0L", "-1L", "stops"
        )
    )
