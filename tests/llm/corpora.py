"""Small synthetic corpora for tests."""

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

from loanloom.sources.tables import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """bucket cleaned content count ids item kept key length node offset piece row row_key
              sequence_id size slice spans start term token _salt""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  one\nONE one",
    "It's 12.5% off, isn't it?!  We'll see;\n\n  they'd've. ",
    "ΟΔΟΣ İstanbul ǅ ß ẞ ﬁ é ́ ×. ÷, Àÿ.",
    "日本語 の 文 😀 👩‍👩‍👧 \U0010ffff",
    "wide  spaces  here　 \u0085 and\x1c \x00 controls﻿",
    "a<|endoftext|>b  <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "▁marked ▁▁ <s> <0x41>",
    "a" * 3000 + " " + "ab" * 700 + " " * 500,
]


def generate_text(seed, num_words, vocab_size=3000):
    """Generate text from a synthetic vocabulary with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def mutate_text(text, seed, num_changes):
    """Return the text with ``num_changes`` of its words replaced by random ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with edge-case texts, a very long text, a duplicate row, and duplicate and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 40_000)], -3))
    return [
        *rows,
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
        (None, "no id"),
        (None, None),
    ]


def make_documents_df(spark, rows):
    """Build a multi-partition ``(doc_id, text)`` DataFrame with extra null and conflicting columns."""
    docs = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return docs.withColumns(
        extra_columns | {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def read_stored_rows(data_dir, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(
        Path(data_dir) / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def _make_word(word_id):
    syllables = "ta ne ri so lu ma ke di ro va sen tor".split()
    word = ""
    while word_id:
        word_id, digit = divmod(word_id, len(syllables))
        word += syllables[digit]
    return word
