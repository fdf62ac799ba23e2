"""Text and DataFrame helpers for the tests. All text, including malformed input, is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

COMMON_WORDS = "the of and to a in is that it was".split()
SYLLABLES = "ka lo mi ren sta tu ver wo bli dan".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "12 34 !?",
    "İstanbul ΣΟΦΟΣ cafe\u0301 中文 😀\x00\x1c\xa0x",
    "it's <|endoftext|> we'll 'RE 100.0",
    "x" * 5000,
]


def prose(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate one line of synthetic words interleaved with stop words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(COMMON_WORDS) if i % 3 == 0 else "".join(rng.choices(syllables, k=3))
        for i in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique new words."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing values with null."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or intermediate columns."""
    internal_names = (
        "row",
        "node",
        "key",
        "rank",
        "count",
        "size",
        "_slice",
        "_salt",
        "odd.name",
    )
    extra_columns = dict.fromkeys((*internal_names, *names), lit("extra"))
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def collect_sorted_by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries sorted by ``key``."""
    return df.toArrow().sort_by(key).to_pylist()


def classes_by_brute_force(
    sets: Sequence[set], threshold: float
) -> list[tuple[int, int, int]]:
    """Cluster by all-pairs Jaccard similarity into (index, lowest index in cluster, degree)."""
    adjacency = [
        [
            j
            for j, b in enumerate(sets)
            if i != j and a and len(a & b) / len(a | b) >= threshold
        ]
        for i, a in enumerate(sets)
    ]
    roots = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return [
        (node, roots[node], len(neighbors)) for node, neighbors in enumerate(adjacency)
    ]
