"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtide.session import create_local_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion ly wh sh".split(),
    "de": "en er ch ein ung sch keit lich ver ge ß ü ö ä tz pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ция".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 ...",
    "nul \0 inside\0",
    "naïve 😀 日本語のテキスト é İΣ",
    "no break space   here\u0085too",
    "it's <|endoftext|> we'll \"quote\"!!'s",
]


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, ...)`` rows with three partitions."""
    schema = "doc_id long, text string" + (f", {extra_schema}" if extra_schema else "")
    return create_local_df(spark, list(rows), schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's column names, plus one with a dotted name."""
    return df.withColumns(
        {name: lit("mine") for name in (*column_names, "result", "salt", "a.b")}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
