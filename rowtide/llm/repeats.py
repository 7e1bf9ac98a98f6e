"""Exact substring deduplication across documents, using suffix arrays.

A byte is removed if it is part of a ``length``-byte substring that also occurs in a document with
a smaller id. The corpus is shuffled once into groups of about one shard each, and the shuffle
output is read three times:

1. Every substring has an *anchor*: a content-defined span within it, shared by about fifteen
   neighbouring substrings. Shards exchange anchor hashes. A substring whose anchor is unique to
   its shard cannot occur in another shard, so it is never sent to one.
2. Each shard builds its suffix array and longest common prefixes to resolve local duplicates.
   One copy of each remaining substring is sent to its anchor's bucket, where equal substrings from
   all shards are merged by binary search. To avoid skew, substrings with a very frequent anchor
   are distributed across the buckets individually instead.
3. The positions of duplicate substrings are sent back to their groups, which remove the spans.

Hashes are used only for routing. Equality is always checked by comparing bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, when, xxhash64
from pyspark.sql.types import StructType

from rowtide.llm.cluster import count_partitions, ship_package, get_shuffle_partitions
from rowtide.llm.parcels import MESSAGE_SCHEMA
from rowtide.llm.shards import REPEAT_RESULT_SCHEMA, RepeatSearch, ShardedRepeatSearch

# Approximate maximum number of shards that a task processes sequentially.
_SHARDS_PER_TASK = 64

_MAX_DOC_ID = 2**63 - 1


def find_repeats(docs: DataFrame, config: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Find the byte spans of each row's UTF-8 text that also occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed ranges as byte
    offsets, end-exclusive) and ``kept`` (the remaining bytes). Matches are based on the original
    input, may overlap and never span documents. Null text is treated as empty. Rows with equal ids
    are not deduplicated against each other, and null ids sort last. Other columns are ignored.
    """
    result_df = _search_repeats(
        docs, config, whole_characters=False, carried=[col("doc_id")]
    )
    return result_df.withColumnRenamed("carried_0", "doc_id")


def remove_repeats(docs: DataFrame, config: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``.

    Partially matched characters are removed entirely to keep the UTF-8 valid. Documents left blank
    by the removal are dropped. Null texts stay null, and other columns are unchanged.
    """
    text_idx = [name.lower() for name in docs.columns].index("text")
    temp_names = [f"column_{i}" for i in range(len(docs.columns))]
    renamed_df = docs.select("*", "doc_id", "text").toDF(*temp_names, "doc_id", "text")
    passthrough_cols = [col(name) for name in temp_names]
    passthrough_cols[text_idx] = col("text").isNotNull()
    result_df = _search_repeats(
        renamed_df, config, whole_characters=True, carried=passthrough_cols
    )
    text = col("kept").cast("string")
    columns = [col(f"carried_{i}") for i in range(len(temp_names))]
    columns[text_idx] = when(columns[text_idx], text)
    filtered_df = result_df.filter((col("n_removed") == 0) | text.rlike(r"\S"))
    return filtered_df.select(columns).toDF(*docs.columns)


def _search_repeats(
    docs: DataFrame, config: RepeatSearch, whole_characters: bool, carried: list[Column]
) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    input_df = docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("owner"),
        coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text"),
        *(column.alias(f"carried_{i}") for i, column in enumerate(carried)),
    )
    # Add a small per-row overhead so that large numbers of empty texts are partitioned too.
    total_bytes = input_df.agg(
        F.sum(octet_length("text") + lit(16).cast("long"))
    ).first()[0]
    num_groups = count_partitions(total_bytes, config.shard_bytes)
    job = ShardedRepeatSearch(config, num_groups)
    num_partitions = max(
        get_shuffle_partitions(spark), count_partitions(num_groups, _SHARDS_PER_TASK)
    )
    group_id = pmod(xxhash64("owner", "text"), lit(num_groups))
    partitioned_df = input_df.withColumn("group", group_id).repartition(
        num_partitions, "group"
    )

    def group_by_receiver(messages_df: DataFrame):
        return messages_df.repartition(num_partitions, "receiver").groupBy("receiver")

    def cogroup_with_texts(messages_df: DataFrame):
        return partitioned_df.groupBy("group").cogroup(group_by_receiver(messages_df))

    anchors_df = partitioned_df.groupBy("group").applyInArrow(
        lambda texts: job.list_anchors(texts), MESSAGE_SCHEMA
    )
    shared_df = group_by_receiver(anchors_df).applyInArrow(
        lambda messages: job.match_anchors(messages), MESSAGE_SCHEMA
    )
    substrings_df = cogroup_with_texts(shared_df).applyInArrow(
        lambda texts, messages: job.search_shards(texts, messages), MESSAGE_SCHEMA
    )
    repeats_df = group_by_receiver(substrings_df).applyInArrow(
        lambda messages: job.merge_shards(messages), MESSAGE_SCHEMA
    )
    return cogroup_with_texts(repeats_df).applyInArrow(
        lambda texts, messages: job.cut_repeats(texts, messages, whole_characters),
        StructType(
            input_df.schema.fields[2:] + StructType.fromDDL(REPEAT_RESULT_SCHEMA).fields
        ),
    )
