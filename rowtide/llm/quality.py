"""Quality filtering: two fixed rules, then robust outlier detection per language and source.

Fixed thresholds on symbols or capitals do not generalize across kinds of text. Instead, each
document gets a feature vector of such statistics, and is rejected if it is an outlier for its
language and source. Everything here runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.functions.columns import quoted
from rowtide.llm.cluster import max_output_files, side_tables
from rowtide.llm.robust import chi_square_quantile, fit_estimates, squared_distance
from rowtide.store.folders import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Maps each feature expression to a deviation considered normal in any group. Log and square root
# transforms stabilize the variance of lengths and ratios.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.03,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "ln(1 + n_distinct_words) / ln(1 + n_words)": 0.02,
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    Attributes:
        min_words: Documents with fewer words fail the base rules.
        max_repeat_percent: Documents with a higher percentage of words in repeated trigrams also fail.
        support: The fraction of a group assumed to be inliers, in the range [0.5, 1).
        confidence: The fraction of a normally distributed group that would be kept.
        min_group: A source with fewer documents in a language is compared with the whole language,
            and a language with fewer is compared with the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    confidence: float = 0.99999
    min_group: int = 100

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or not 0.5 <= self.support < 1
            or not 0 < self.confidence < 1
        ):
            raise ValueError("min_words, support or confidence is out of range")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``distance`` per row.

    ``distance`` is the robust Mahalanobis distance. It is null for rows that fail the base rules,
    including null and empty texts; these rows are excluded from the estimates. It is also null, and
    the row is kept, if the whole corpus is smaller than ``min_group``. A null ``lang`` or ``source``
    is a distinct value, duplicate rows are counted separately, and other columns are ignored.
    """
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    features = when(~base_failed, array(*map(F.expr, _STATISTICS)))
    group_key = array(col("lang").cast("string"), col("source").cast("string")).alias(
        "own"
    )
    with side_tables(docs) as stage:
        stats_df = text_statistics(docs.select("doc_id", group_key, "text"))
        features_df = stage(
            stats_df.select(
                "doc_id",
                "own",
                *COUNT_COLUMNS,
                base_failed.alias("base_failed"),
                features.alias("x"),
            )
        )
        valid_df = features_df.filter("not base_failed")
        groups_df = stage(_reference_groups(valid_df, rules.min_group))
        # A document contributes to its source, language and corpus groups, where those are needed.
        rollup_key = explode(array(*(F.slice("own", 1, depth) for depth in range(3))))
        points_df = valid_df.select(rollup_key.alias("group"), "x").join(
            groups_df, "group", "left_semi"
        )
        points_df = stage(points_df.withColumn("group", xxhash64(to_json("group"))))
        estimates_df = fit_estimates(
            points_df, list(_STATISTICS.values()), stage, rules.support
        )

        groups_df = groups_df.withColumn("group", xxhash64(to_json("group")))
        distance_sq = when(~col("base_failed"), squared_distance(len(_STATISTICS)))
        threshold = chi_square_quantile(rules.confidence, len(_STATISTICS))
        scored_df = features_df.join(
            stage(groups_df.join(estimates_df, "group")), "own", "left"
        ).select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            (~col("base_failed") & (zeroifnull(distance_sq) <= threshold)).alias(
                "kept"
            ),
            sqrt(distance_sq).alias("distance"),
        )
        return materialize(scored_df.coalesce(max_output_files(docs)))


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace ``text`` with per-row count columns. Null text is treated as empty.

    Words are split on ASCII whitespace, and characters are code points. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by
    word trigrams that occur more than once in the text, including the first occurrence.
    """
    # Sort the trigrams so that duplicates are adjacent.
    trigrams = """sort_array(arrays_zip(
        slice(words, 1, size(words) - 2), slice(words, 2, size(words) - 2),
        slice(words, 3, size(words) - 2), sequence(0, size(words) - 3)))"""
    equals_previous = " and ".join(
        f"windows[i]['{field}'] = windows[i - 1]['{field}']" for field in (2, 1, 0)
    )
    word_positions = ", ".join(
        f"windows[i - {lag}]['3'] + {n}" for lag in (0, 1) for n in range(3)
    )
    duplicate_indices = (
        f"filter(sequence(1, size(windows) - 1), i -> {equals_previous})"
    )
    repeated_positions = f"transform({duplicate_indices}, i -> array({word_positions}))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) > 3, size(array_distinct(flatten({repeated_positions}))), 0)",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L}\s\p{M}]')",
    }
    passthrough = struct(*map(quoted, df.drop("text", *count_exprs).columns)).alias(
        "carried"
    )
    return (
        df.select(
            passthrough, coalesce(col("text").cast("string"), lit("")).alias("text")
        )
        .selectExpr(
            "*",
            r"regexp_extract_all(text, r'\S+', 0) as words",
            r"filter(split(text, '\n'), line -> line rlike r'\S') as lines",
        )
        .selectExpr("*", f"if(size(words) > 3, {trigrams}, null) as windows")
        .selectExpr(
            "carried.*",
            *(f"bigint({expr}) as {name}" for name, expr in count_exprs.items()),
        )
    )


def _reference_groups(valid_df: DataFrame, min_group: int) -> DataFrame:
    """Map each language and source to the most specific ``group`` with enough rows for estimation."""
    return (
        valid_df.groupBy("own")
        .count()
        .selectExpr(
            "own",
            f"""case when count >= {min_group} then own
                when sum(count) over (partition by own[0]) >= {min_group} then slice(own, 1, 1)
                when {valid_df.count() >= min_group} then slice(own, 1, 0) end as group""",
        )
        .filter("group is not null")
    )
