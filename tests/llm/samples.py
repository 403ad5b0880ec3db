"""Small synthetic corpora and shared test helpers."""

import hashlib
import random

SYLLABLES = "ba co di fu ga he jo ku la me ni po ra su ti vo wé xa yü zo".split()
FUNCTION_WORDS = "a an of to in is it on".split()

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_result _key _value _common _lines text_key row signals fingerprint label member first "
    "group size order block position high low start end kind owner count a.b"
).split()


def generate_prose(seed: int, num_words: int, words_per_line: int = 40) -> str:
    """Generate sentences of synthetic words, with a line break every `words_per_line` words."""
    rng = random.Random(seed)
    parts = []
    capitalize = True
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else word
        word = word.capitalize() if capitalize else word
        capitalize = (
            position % words_per_line == 0
            or position == num_words
            or rng.random() < 0.1
        )
        parts.append(
            word + "." * capitalize + ("\n" if position % words_per_line == 0 else " ")
        )
    return "".join(parts).rstrip()


def create_documents_df(spark, texts, partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, or from texts with IDs assigned from 0."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, long and duplicate texts with null, negative and duplicate IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "\n\n"),
        (5, "one"),
        (6, generate_prose(6, 60)),
        (6, generate_prose(6, 60)),
        (6, generate_prose(7, 60)),
        (None, generate_prose(6, 60)),
        (None, generate_prose(8, 60)),
        (None, None),
        (-9, generate_prose(6, 60)),
        (10, "nul\x00byte \U0001f600 中文 no break next\u0085line İIſ " * 9),
        (11, generate_prose(11, 60_000)),
        (12, "x" * 300_000),
    ]


def with_conflicting_columns(docs_df):
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with its own name as the value."""
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def has_clashing_columns(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
