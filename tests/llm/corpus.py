"""Small test corpora. The text is synthetic, generated from random syllables."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quoteloom.llm.tables import DOCUMENTS
from tests.builders import make_df

_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vé", "po", "dün", "ix"]
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", "s", "ta")
]
_FREQUENCIES = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Tokenizer edge cases: unusual whitespace, non-ASCII uppercase letters, multi-byte characters and NUL.
EDGE_CASE_TEXTS = [None, "", " ", "\t\n\v\f\r", "one", "Two WORDS"]
EDGE_CASE_TEXTS += [" É é\u00a0İ\u2003x ", "😀 𝒜\x00b \x1c\x85", "a\r\nb\n\n c\n"]

# Names of output and intermediate columns that could collide with a caller's own columns.
COLLIDING_COLUMNS = (
    "key count size row group order score shard block bit bitmap root rate target copies kept host path rule verdict "
    "fingerprint text_key text_sha256 n_tokens n_words bytes spans removed passages matched_row result_fields col a.b"
).split()


def generate_text(random: Random, num_words: int) -> str:
    return " ".join(random.choices(WORDS, _FREQUENCIES, k=num_words))


def make_document_rows(texts: Iterable[str | None], **overrides) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **overrides}
        for doc_id, text in enumerate(texts)
    ]


def make_edge_case_rows(long_text_words: int = 40_000) -> list[dict]:
    """Build rows with the edge-case texts, a very long text, a duplicate row, an id with two texts and two null ids."""
    random = Random(1)
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(random, long_text_words),
            *(generate_text(random, 60) for _ in range(8)),
        ],
        source="web",
    )
    null_id_rows = [
        {"doc_id": None, "text": text, "source": None}
        for text in (generate_text(random, 50), None)
    ]
    return [
        *rows,
        rows[-1],
        {**rows[-2], "text": generate_text(random, 45)},
        *null_id_rows,
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a documents DataFrame from the rows, with all of ``COLLIDING_COLUMNS`` added."""
    return with_colliding_columns(make_df(spark, DOCUMENTS, rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def assert_columns_preserved(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that the colliding columns are present and unchanged, except for ``replaced_columns``."""
    assert len(result_df.columns) == len(set(result_df.columns))
    preserved_columns = [
        f"`{name}`" for name in COLLIDING_COLUMNS if name not in replaced_columns
    ]
    assert set(result_df.select(preserved_columns).first()) == {"mine"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow"))


def count_shuffles(df: DataFrame) -> int:
    return get_physical_plan(df).count("Exchange") - get_physical_plan(df).count(
        "BroadcastExchange"
    )


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()
