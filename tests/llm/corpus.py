"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from waveloom.llm.tokens import Vocabulary
from waveloom.sources.small_tables import create_dataframe

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    document key row position rank count start end length slot block stream weight first fingerprint component
    mask bits stays rows salt group name word n parts score kept n_words ids draw route shard task origin
    text_hash removed_runs lines lang_pred entries _range a.b copies salts selected
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "a b 　 É\x00 \U0001f600\x1c İß",
    "\n\nx\n\n",
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random lowercase words."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join("etaoinshrd"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` with up to three partitions."""
    return create_dataframe(spark, rows, schema).coalesce(3)


def build_edge_case_rows(first_id: int = 1_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a duplicate row, an ID with two different texts, and null IDs."""
    duplicate_text, other_text = (
        generate_text(random.Random(seed), 30) for seed in (-1, -2)
    )
    rows = [(first_id + 100, duplicate_text)] * 2 + [
        (first_id + 100, other_text),
        (None, "without an id"),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, first_id), *rows]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMN_NAMES` that is not already present, set to the literal `mine`."""
    return docs_df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in docs_df.columns
        ),
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. `lower` only lowercases ASCII letters."""
    encoded = (text or "").encode()
    return [word.decode() for word in (encoded.lower() if lower else encoded).split()]


def reference_token_ids(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    """Return the token IDs from encoding each full text directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.special_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode token IDs stored as little-endian uint32 values."""
    return np.frombuffer(packed_ids, "<u4").tolist()
