"""Jobs that run each operator on a full corpus with production settings.

Every job takes ``(spark, data_dir)``. The directory contains ``documents.parquet`` (doc_id, text,
lang, source, n_chars) and ``pages.parquet`` (page_id, url, html). Any output files are written to
a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size, when

from rowtide.llm import bpe
from rowtide.llm.capture_index import build_capture_index
from rowtide.llm.cluster import repartition_across_cores
from rowtide.llm.jaccard import jaccard_join
from rowtide.llm.language import identify_languages, learn_profiles
from rowtide.llm.mixing import ANY, Mixture, mix
from rowtide.llm.pieces import read_tokenizer
from rowtide.llm.quality import evaluate_quality
from rowtide.llm.repeats import find_repeats
from rowtide.llm.token_files import TokenLayout, read_token_files, write_token_files
from rowtide.llm.warc import write_archives
from rowtide.store.folders import scratch_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# Pages have no timestamp column, so all are archived with the crawl timestamp.
CRAWL_TIME = datetime(2025, 2, 1, tzinfo=UTC)

# Curated sources by domain. All other sources are treated as web text.
DOMAINS = {
    "reference": ("src1", "src2", "src3", "src4", "src5", "src6"),
    "books": ("src7", "src8", "src9"),
}

# A budget of 80% of the corpus token count, weighted towards curated and non-English text.
MIXTURE = Mixture(
    weights={
        ("web",): 5,
        ("reference",): 3,
        ("books",): 2,
        (ANY, "en"): 9,
        (ANY, "de"): 4,
        (ANY, "fr"): 4,
        (ANY, "es"): 3,
        ("web", ANY, "src0"): 5,
    },
    share=0.8,
    max_epochs=2,
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain() -> Column:
    """Return an expression that maps a document's ``source`` to its domain."""
    source = col("source").cast("string")
    curated = (when(source.isin(*sources), name) for name, sources in DOMAINS.items())
    return coalesce(*curated, lit("web"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that appear in an earlier document.

    Returns per-document removal counts and a digest of the remaining text.
    """
    return find_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def arrow_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir),
        path,
        read_tokenizer(TOKENIZER),
        TokenLayout(END_ID),
    )
    return read_token_files(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def rank_order_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, training profiles on all but a 20% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = repartition_across_cores(read_table(spark, data_dir)).withColumn(
        "held_out", held_out
    )
    profiles = learn_profiles(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )


def hierarchical_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus using :data:`MIXTURE`, returning one row per sampled document and epoch."""
    docs = repartition_across_cores(read_table(spark, data_dir)).withColumn(
        "domain", domain()
    )
    return mix(docs, MIXTURE).select(
        "doc_id", "epoch", "domain", "lang", "source", "n_tokens"
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the capture index built from them."""
    path = scratch_path(spark, "crawl")
    pages = repartition_across_cores(read_table(spark, data_dir, "pages"))
    write_archives(pages, f"{path}/archives", lit(CRAWL_TIME))
    return build_capture_index(spark, f"{path}/archives", f"{path}/index").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "capture_no",
    )


def robust_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and outlier checks."""
    return evaluate_quality(repartition_across_cores(read_table(spark, data_dir)))


def tree_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(repartition_across_cores(read_table(spark, data_dir))).drop("ids")


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode documents, returning packed ids and digests of the ids and decoded text."""
    return bpe.encode(
        docs, read_tokenizer(TOKENIZER), packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def minhash_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and number of linked documents."""
    return jaccard_join(repartition_across_cores(read_table(spark, data_dir)))
