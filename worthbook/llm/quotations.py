"""Reconstruct conversations from quoted replies using only built-in Spark functions.

Each message is split into passages by ``>`` quote level. Quoted passages are normalised and hashed
both whole and line by line, so that rewrapped and trimmed quotes still match. Each hash is joined
to the earliest message in the conversation that contains it unquoted. A message's parent is the
source of its shallowest matched quote, with ties broken by most quoted text, then by latest
message. Without a matched quote, the parent is the previous message. Conversations are then ordered
depth first, each reply below its parent, with quotes and "... wrote:" attribution lines removed.

Messages are first sorted by ``turn`` (nulls last), then by role and text hash. Duplicate rows are
dropped. Rows with a null ``conv_id`` form one conversation. Null text is treated as empty, and null
roles are preserved. Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.llm.reply_order import with_reply_order
from worthbook.llm.rows import stored
from worthbook.llm.text import WHITESPACE_PATTERN
from worthbook.plans.fence import with_pushdown_barrier
from worthbook.plans.joins import join_skewed
from worthbook.plans.ordered import choose_window_strategy

_QUOTE_PREFIX_PATTERN = r"^[> \t]*"
_ATTRIBUTION_PATTERN = r"(wrote|writes|said|schrieb|a écrit ?|escribió):$"


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Deduplicate and thread messages, given ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns these columns with quotes stripped from ``text``, plus the zero-based ``position`` in
    reply order and ``depth``, the ``parent_turn``, whether the parent was ``linked_by_quote``,
    the number of ``quoted_lines`` and the maximum ``quote_level``.
    """
    parsed = stored(_parse_messages(messages), "messages")
    numbered = stored(_number_messages(parsed), "numbered-messages")
    passages = parsed.select("serial", "passages").join(numbered, "serial")
    default_parent = F.nullif(F.col("number") - 1, F.lit(0))
    linked = numbered.join(
        _find_quoted_parents(passages), ["thread", "number"], "left"
    ).withColumns(
        {
            "parent": F.coalesce("parent", default_parent),
            "linked_by_quote": F.isnotnull("parent"),
        }
    )
    replies = stored(linked, "replies")
    parent_turns = replies.select(
        "thread", F.col("number").alias("parent"), F.col("turn").alias("answered")
    )
    ordered = join_skewed(
        with_reply_order(replies), parent_turns, "thread", "parent", how="left"
    )
    return parsed.join(ordered.drop("thread", "turn"), "serial").select(
        "thread.conv_id",
        "position",
        "turn",
        "role",
        "text",
        "depth",
        F.col("answered").alias("parent_turn"),
        "linked_by_quote",
        "quoted_lines",
        "quote_level",
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract unquoted text and the quote level, hash and length of each passage and line."""
    # Wrap the conversation id in a struct to make it a null-safe join key.
    thread_key = F.struct("conv_id").alias("thread")
    text = F.coalesce("text", F.lit(""))
    lines = F.transform(F.split(text, r"\r?\n"), _parse_line).alias("lines")
    with_lines = with_pushdown_barrier(
        messages.select(
            thread_key, "turn", "role", F.xxhash64(text).alias("text_hash"), lines
        )
    )
    lines = F.col("lines")

    def is_content(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        line_after_next = F.get(lines, index + 2)
        quote_candidate = F.when(next_line["normal"] == "", line_after_next).otherwise(
            next_line
        )
        precedes_quote = F.coalesce(
            quote_candidate["level"] > line["level"], F.lit(False)
        )
        return ~(precedes_quote & line["normal"].rlike(_ATTRIBUTION_PATTERN))

    def get_passage_start(line: Column, index: Column) -> Column:
        prev_line = F.get(lines, index - 1)
        is_continuation = (prev_line["level"] == line["level"]) & (
            prev_line["normal"] != ""
        )
        return F.when(~F.coalesce(is_continuation, F.lit(False)), index)

    def hash_multiline_passage(start: Column, index: Column) -> Column:
        stop = F.coalesce(F.get("starts", index + 1), F.size(lines))
        normalised = F.trim(
            F.array_join(F.slice(lines, start + 1, stop - start)["normal"], " ")
        )
        return F.when(
            stop - start > 1, _hash_passage(lines[start]["level"], normalised)
        )

    content = with_pushdown_barrier(
        with_lines.withColumn("lines", F.filter(lines, is_content))
    )
    starts = F.array_compact(F.transform(lines, get_passage_start))
    line_hashes = F.transform(
        lines, lambda line: _hash_passage(line["level"], line["normal"])
    )
    hashes = F.concat(F.transform("starts", hash_multiline_passage), line_hashes)
    unquoted_text = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["raw"], "\n"
    )
    return with_pushdown_barrier(content.withColumn("starts", starts)).select(
        F.monotonically_increasing_id().alias("serial"),
        "thread",
        "turn",
        "role",
        "text_hash",
        F.btrim(F.regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), F.lit("\n")).alias(
            "text"
        ),
        F.filter(hashes, lambda passage: passage["length"] > 0).alias("passages"),
        F.size(F.filter(lines, lambda line: line["level"] > 0)).alias("quoted_lines"),
        F.array_max(lines["level"]).alias("quote_level"),
    )


def _parse_line(raw: Column) -> Column:
    level = F.length(
        F.translate(F.regexp_extract(raw, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
    )
    text = F.regexp_replace(
        F.regexp_replace(raw, _QUOTE_PREFIX_PATTERN, ""), WHITESPACE_PATTERN, " "
    )
    return F.struct(
        raw.alias("raw"), level.alias("level"), F.lower(F.trim(text)).alias("normal")
    )


def _hash_passage(level: Column, normalised: Column) -> Column:
    return F.struct(
        level.alias("level"),
        F.xxhash64(normalised).alias("hash"),
        F.length(normalised).alias("length"),
    )


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Keep one ``serial`` per distinct message and assign a one-based ``number`` in its thread."""
    grouped = parsed.groupBy("thread", "turn", "role", "text_hash")
    distinct = stored(grouped.agg(F.min("serial").alias("serial")), "distinct-messages")
    order_by = [F.asc_nulls_last("turn"), F.asc_nulls_last("role"), "text_hash"]
    numbered = choose_window_strategy(distinct, ["thread"], order_by).with_sums(
        distinct, messages=F.lit(1)
    )
    return numbered.select(
        "serial", "thread", "turn", F.col("running_messages").alias("number")
    )


def _find_quoted_parents(messages: DataFrame) -> DataFrame:
    """Find the ``parent`` of each message that quotes an earlier one.

    Each hash has one origin per thread, however often it occurs, so the join never fans out.
    """
    passages = messages.select("thread", "number", F.inline("passages"))
    unquoted = passages.filter(F.col("level") == 0)
    origins = unquoted.groupBy("thread", "hash").agg(F.min("number").alias("origin"))
    matches = join_skewed(
        passages.filter(F.col("level") > 0), origins, "thread", "hash"
    )
    candidates = (
        matches.filter(F.col("origin") < F.col("number"))
        .groupBy("thread", "number", "level", "origin")
        .agg(F.sum("length").alias("quoted"))
    )
    priority = F.struct(-F.col("level"), "quoted", "origin")
    return candidates.groupBy("thread", "number").agg(
        F.max_by("origin", priority).alias("parent")
    )
