"""Small test corpora. All text is synthetic."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren tu sha vel or in pe du an".split()
_WORDS = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in ("", "n", "ta")
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "batch bits block bucket component component_id count digest features gram held_out"
    " host ids kept key label language layout list n_words path place predicted rank row rule score"
    " set_id shard shards size text_hash token value verdict words"
    " anchor_id first form n query_id range root run vector windows word word_id"
).split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_WORDS) + ("." if rng.random() < 0.1 else "")
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï  cödé\u00a0ΣΑΣ İ e\u0301 😀😀 日本語\x00\x1c×÷ ß\n\n \nend\n",
    "it's <|endoftext|>we'll  <|startoftext|> 12,5% #tag a|b",
    "x" * 70_000,
    "same line\nsame line\n" * 40,
    generate_text(-1, 60_000),
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    table = pa.table(dict(zip(column_names, zip(*rows))))
    return spark.createDataFrame(table, schema).coalesce(partitions)


def documents(
    spark: SparkSession, texts: list[str | None], lang: str = "xx"
) -> DataFrame:
    """Create a DataFrame with one document per text and sequential ids starting at 0."""
    rows = [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    return create_df(spark, rows, "doc_id long, text string, lang string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with duplicate rows and texts, nulls in every column, and extra columns."""
    rows = [(1, generate_text(1), "xx")] * 2
    rows += [
        (2, generate_text(1), "xx"),
        (None, generate_text(2), None),
        (3, None, None),
    ]
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, lang string")
    )


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def create_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (id, vector, label) rows, adding columns with conflicting names."""
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def random_embeddings(
    seed: int, count: int, dimension: int = 12, labels: int = 3
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (vec_id, [rng.gauss(0, 0.2) for _ in range(dimension)], rng.randrange(labels))
        for vec_id in range(count)
    ]


def create_edge_case_embeddings() -> list[tuple]:
    """Create rows with nulls in every column, mismatched dimensions and duplicate ids.

    About a third of the rows share the same vector.
    """
    rows = random_embeddings(5, 60, 4)
    rows += [(vec_id, rows[0][1], vec_id % 2) for vec_id in range(60, 100)]
    edge_cases = [
        None,
        [0.5, None],
        [float("nan")],
        [0.1, float("-inf")],
        [],
        [0.0] * 4,
        [0.9],
        [-0.001],
    ]
    rows += [(100 + i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [
        (-(2**63), [0.3] * 5000, 0),
        (2**63 - 1, [-0.2] * 17, 2),
        (120, [0.7] * 4, 9),
    ]
    return rows + [
        (None, [1.0] * 4, 1),
        (121, [1.0] * 4, None),
        rows[3],
        (4, [0.1] * 4, 0),
    ]
