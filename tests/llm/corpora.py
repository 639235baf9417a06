"""Small synthetic corpora and helpers for the tests."""

import random

from pyspark.sql.functions import lit

from wardsight.runtime import create_literal_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "block",
    "bucket",
    "key",
    "_key",
    "row",
    "place",
    "edits",
    "words",
    "length",
    "score",
    "keep",
    "kept",
    "_salt",
    "class_id",
    "spans",
    "votes",
    "language",
    "draw",
    "sequence_id",
    "found",
    "start",
)

_SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ri", "so", "tu", "vé", "ßa", "Wo", "zi"]


def random_text(seed, num_words, syllables=_SYLLABLES):
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1001, None),
    (1002, ""),
    (1003, " \n\t\x0b\x0c\r "),
    (1004, "word"),
    (1005, "😀 日本語の文章。 non breaking İSTANBUL \x00 nul\r\nline\u0085end " * 12),
    (1006, "x" * 70_000),
    (1007, "spam " * 3_000),
    (1008, random_text("very long", 80_000)),
    (1009, random_text("repeated row", 70)),
    (1009, random_text("repeated row", 70)),
    (1010, random_text("one text of a repeated id", 60)),
    (1010, random_text("another text of that id", 60)),
    (None, random_text("repeated row", 70)),
    (None, random_text("no id", 55)),
    (-5, random_text("very long", 100)),
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns that collide with internal column names."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})


def plain(value):
    """Recursively convert Row objects to plain tuples."""
    if isinstance(value, tuple | list):
        return (list if isinstance(value, list) else tuple)(map(plain, value))
    return value


def assert_same_rows(df, expected):
    assert sorted(plain(df.collect()), key=repr) == sorted(expected, key=repr)
