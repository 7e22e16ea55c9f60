"""Small synthetic test corpora and helpers for building them."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from marketlens.sources.tables import create_small_table

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "row",
    "node",
    "count",
    "positions",
    "digest",
    "words",
    "score",
    "kept_text",
    "host",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "?! ... \x00"),
    (9005, "İstanbul ΣΊΣΥΦΟΣ Straße\u00a0nbsp 漢字 😀😀 e\u0301\r\nsecond\u2028line"),
    (None, "a row without an id"),
    (None, "another row without an id"),
    (None, None),
    (9006, "a row that is there twice"),
    (9006, "a row that is there twice"),
    (9007, "one id with two texts"),
    (9007, "one id with quite different texts"),
    (-5, "x" * 70_000),
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def tokenize_normalized(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def tokenize_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, num_words, vocabulary=5000):
    """Return a seeded list of random three-syllable words."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return [
        "".join("bcdfghklmnprstvwxzjq"[n // 20**i % 20] + "aeo"[i] for i in range(3))
        for n in word_ids
    ]


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    extra_schema = ", ".join(f"`{name}` int" for name in CONFLICTING_COLUMN_NAMES)
    return create_small_table(
        spark,
        [(*row, *range(len(CONFLICTING_COLUMN_NAMES))) for row in rows],
        f"{schema}, {extra_schema}",
    ).repartition(3)


def write_tables(output_dir, **tables):
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def read_sample_rows(spark, data_dir, table="documents", columns=("doc_id", "text")):
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/{table}.parquet")
        .select(*columns)
        .collect()
    ]
