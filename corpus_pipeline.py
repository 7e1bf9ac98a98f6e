"""Corpus preprocessing pipeline: language identification, deduplication, mixing and tokenization.

Run it as ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``, or with ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from rowtide.llm import jobs
from rowtide.llm.cluster import repartition_across_cores
from rowtide.llm.jaccard import drop_near_duplicates
from rowtide.llm.language import identify_languages, learn_profiles
from rowtide.llm.mixing import mix
from rowtide.llm.repeats import remove_repeats
from rowtide.session import build_session
from rowtide.store.folders import materialize, staging

# Prose scores about 0.9 against its own language, very short text 0.6, and an unknown script 0.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a labelled language and set ``lang`` to the prediction.

    Documents with null text or no letters are dropped. If no document is labelled, there are no
    language profiles to score against, so all remaining documents are kept.
    """
    profiles = learn_profiles(docs := repartition_across_cores(docs))
    if not profiles.grams:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_wrap_rows(docs, "text"), profiles)
    scored_df = scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE)
    relabelled_row = col("row").withField("lang", col("lang_pred"))
    return scored_df.select(relabelled_row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (word 5-gram Jaccard threshold 0.8)."""
    return drop_near_duplicates(repartition_across_cores(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample to the target mixture weights. A document sampled in two epochs yields two rows."""
    wrapped_df = _wrap_rows(
        repartition_across_cores(docs), "doc_id", "text", "lang", "source"
    )
    return mix(wrapped_df.withColumn("domain", jobs.domain()), jobs.MIXTURE).select(
        "row.*"
    )


def encode_to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids and digests of the ids and the decoded text."""
    return jobs.round_trip(repartition_across_cores(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("bpe", encode_to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is written to shared scratch space as Parquet and read by the next, so a
    lost executor costs at most part of one stage. Only the final output is retained.
    """
    docs = jobs.read_table(spark, sf_dir)
    *intermediate_stages, (_, final_transform) = STAGES
    with staging(spark) as stage:
        for _, transform in intermediate_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a full ``row`` struct that operator outputs cannot overwrite."""
    return docs.select(struct("*").alias("row"), *input_cols)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn a corpus into token ids.")
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
