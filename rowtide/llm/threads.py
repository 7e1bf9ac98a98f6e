"""Reconstruct conversation threads from quoted text using DataFrame operations.

Mail and forum archives often lack reply-to metadata, but replies mark quotes with ``>`` and nested
quotes with ``>>``. Every line and every paragraph of a message is a *passage* at its quote level.
Lines match partial quotes, and paragraphs match rewrapped ones. Passages are normalised, hashed
and joined to the earliest message that contains them unquoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    get,
    inline_outer,
    length,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    row_number,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from rowtide.llm.cluster import max_output_files, side_tables, with_group_aggregates
from rowtide.store.folders import Stage, materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"
_ATTRIBUTION_PATTERN = (
    r"(?iu)\b(wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)


def link_conversations(
    messages: DataFrame, min_chars: int = 12, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Assign each row of ``message_id``, ``forum``, ``sent_at``, ``role`` and ``text`` to a thread.

    Returns ``message_id``, ``conversation_id`` (the root message's id), ``parent_id``, ``depth``,
    ``position``, ``role``, ``text`` with quotes and attribution lines removed, and ``turn``: the
    role and text formatted with ``template``. Positions are zero-based and ordered by depth, then
    time, so every reply follows its parent. A conversation is its turns in that order; they stay
    in separate rows because thread size is unbounded.

    Quotes match only earlier messages in the same forum, with timestamp ties broken by id. A
    reply's parent is the highest-scoring source of its outermost matched quotes. Each passage
    scores its length divided by the number of messages that contain it unquoted. Score ties go to
    the later message.

    Null text is treated as empty, a null role defaults to ``user``, null forums form one separate
    forum, and null timestamps and ids sort first. Duplicate rows count as one message and each get
    its result. Rows that share only an id are distinct messages. Other columns are ignored.

    Args:
        min_chars: Minimum passage length. Shorter passages are too likely to match by chance.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    role = coalesce(col("role").cast("string"), lit(DEFAULT_ROLE))
    node = struct(
        "sent_at", "message_id", xxhash64("forum", role, text).alias("content")
    )
    parsed = messages.select(
        node.alias("node"),
        "forum",
        role.alias("role"),
        _parse_lines(text).alias("lines"),
    )
    with side_tables(messages) as stage:
        parent_links = _find_parents(stage(_extract_passages(parsed, min_chars)))
        replies = _number_replies(_resolve_roots(parent_links, stage), stage)
        replies = materialize(replies.coalesce(max_output_files(messages)))

    turns = parsed.select(
        "node", "role", _extract_unquoted_text(col("lines")).alias("text")
    )
    return turns.join(replies, "node", "left").select(
        "node.message_id",
        coalesce("root", "node")["message_id"].alias("conversation_id"),
        "parent_id",
        zeroifnull("depth").alias("depth"),
        zeroifnull("position").alias("position"),
        "role",
        "text",
        format_string(template, "role", "text").alias("turn"),
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level``, unprefixed ``body`` and normalised ``plain``."""

    def parse_line(line: Column) -> Column:
        body = regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")
        return struct(
            regexp_count(
                regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">")
            ).alias("level"),
            body.alias("body"),
            lower(trim(regexp_replace(body, r"[\s\p{Z}]+", " "))).alias("plain"),
        )

    return transform(split(text, r"\r\n?|\n"), parse_line)


def _extract_unquoted_text(lines: Column) -> Column:
    def is_original_text(line: Column, index: Column) -> Column:
        next_line = get(lines, index + 1)
        next_line = when(next_line["plain"] == "", get(lines, index + 2)).otherwise(
            next_line
        )
        is_attribution = (zeroifnull(next_line["level"]) > 0) & line["body"].rlike(
            _ATTRIBUTION_PATTERN
        )
        return (line["level"] == 0) & ~is_attribution

    joined = array_join(F.filter(lines, is_original_text)["body"], "\n")
    return btrim(regexp_replace(joined, r"\n{3,}", "\n\n"), lit(" \t\n"))


def _extract_passages(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Return each message's distinct passages with their ``level``, ``hash`` and ``chars``."""
    lines = col("lines")

    def find_boundaries(direction: int) -> Column:
        """Return the indices of non-blank lines that start (-1) or end (1) a paragraph."""

        def is_boundary(index: Column) -> Column:
            line = lines[index]
            adjacent = get(lines, index + direction)
            same_paragraph = adjacent["level"].eqNullSafe(line["level"]) & (
                adjacent["plain"] != ""
            )
            return (line["plain"] != "") & ~same_paragraph

        return F.filter(sequence(lit(0), size(lines) - 1), is_boundary)

    def build_passage(level: Column, normalised_text: Column) -> Column:
        digest = xxhash64("forum", normalised_text)
        return struct(
            level.alias("level"),
            digest.alias("hash"),
            length(normalised_text).alias("chars"),
        )

    def build_paragraph(first: Column, last: Column) -> Column:
        paragraph_lines = F.slice(lines, first + 1, last - first + 1)
        return build_passage(
            lines[first]["level"], array_join(paragraph_lines["plain"], " ")
        )

    line_passages = transform(
        lines, lambda line: build_passage(line["level"], line["plain"])
    )
    passages = concat(
        line_passages,
        zip_with(find_boundaries(-1), find_boundaries(1), build_paragraph),
    )
    # Use inline_outer so Spark does not infer a filter that parses every message a second time.
    exploded = parsed.select("node", inline_outer(passages))
    return exploded.filter(col("chars") >= max(1, min_chars)).distinct()


def _find_parents(passages: DataFrame) -> DataFrame:
    """Return the ``parent`` of each ``node`` that quotes an earlier message."""
    is_unquoted = col("level") == 0
    quotes = with_group_aggregates(
        passages,
        "hash",
        "node",
        keep=col("origin").isNotNull() & (col("deepest") > 0),
        origin=(F.min, when(is_unquoted, col("node"))),
        writers=(F.sum, is_unquoted.cast("int")),
        deepest=(F.max, "level"),
    ).filter("level > 0 and origin < node")
    scores = quotes.groupBy("node", "level", "origin").agg(
        expr("sum(chars / writers) as weight")
    )
    best_parent = max_by(
        "origin", struct(-col("level"), F.round("weight", 6), "origin")
    )
    return scores.groupBy("node").agg(best_parent.alias("parent"))


def _resolve_roots(parent_links: DataFrame, stage: Stage) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping, doubling the hops each pass."""
    paths = stage(
        parent_links.selectExpr(
            "node",
            "parent.message_id as parent_id",
            "parent as root",
            "1L as depth",
            "true as open",
        )
    )
    while paths.agg(F.max("open")).first()[0]:
        ancestors = paths.selectExpr("node as root", "struct(root, depth, open) as up")
        extended_paths = (
            paths.filter("open")
            .join(ancestors, "root", "left")
            .selectExpr(
                "node",
                "parent_id",
                "coalesce(up.root, root) as root",
                "depth + coalesce(up.depth, 0) as depth",
                "coalesce(up.open, false) as open",
            )
        )
        paths = stage(extended_paths.unionByName(paths.filter("not open")))
    return paths.drop("open")


def _number_replies(replies: DataFrame, stage: Stage) -> DataFrame:
    """Number each thread's replies from 1, range partitioning to avoid skew from large threads."""
    repartitioned = replies.repartitionByRange("root", "depth", "node")
    with_partition_id = stage(repartitioned.withColumn("slice", spark_partition_id()))
    preceding_count = F.sum("count").over(
        Window.partitionBy("root").orderBy("slice")
    ) - col("count")
    partition_counts = with_partition_id.groupBy("root", "slice").count()
    # At most one row per partition: only its first thread can start in an earlier partition.
    offsets = partition_counts.select(
        "root", "slice", preceding_count.alias("before")
    ).filter("before > 0")
    local_row_number = row_number().over(
        Window.partitionBy("root", "slice").orderBy("depth", "node")
    )
    return with_partition_id.join(broadcast(offsets), ["root", "slice"], "left").select(
        *replies.columns, (local_row_number + zeroifnull("before")).alias("position")
    )
