"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    kept keep_id score toxic row range run place content size count group component_id document
    target taken ids n_tokens sketch signatures value start matches flags features probabilities
""".split()


def words(count, seed=0, syllables="ba ke di mo su ran tel vis por lum"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(word_count, seed=0):
    """Generate synthetic text in which every third word is an English stop word."""
    rng = random.Random(seed)
    tokens = words(word_count, seed)
    tokens[::3] = rng.choices(["the", "of", "and", "is"], k=len(tokens[::3]))
    return " ".join(tokens)


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text, lang, source) rows, padding short rows with nulls."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


LONG_TEXT = generate_text(120_000, seed=99)
# Covers nulls in every column, empty and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", "en", "web"),
    (3, " \t\n", None, None),
    (4, generate_text(40, 4), None, "web"),
    (5, generate_text(40, 5), "en", None),
    (6, generate_text(40, 6), "en", "web"),
    (6, generate_text(40, 6), "en", "web"),
    (7, generate_text(40, 7), "en", "books"),
    (7, generate_text(40, 70), "en", "books"),
    (8, LONG_TEXT, "en", "books"),
    (None, generate_text(40, 9), "en", "web"),
    (None, None, None, None),
]
