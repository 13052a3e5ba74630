"""Test data for the corpus jobs. All texts, including the garbled ones, are synthetic."""

import random

from pyspark.sql.functions import lit

_SYLLABLES = "an be chi do el fa gu hé in jo ka lö mi no or pa".split()

# Names that the jobs use for output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "record key size Shard slot range serial fingerprint root block score quality verdict kept "
    "n_tokens pool offset sequence_id payload sha original count band part distance class_id a.b"
).split()


def generate_prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)

    def generate_word():
        stem = "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        return stem + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]

    return "".join(generate_word() for _ in range(words)).strip()


def spam(seed: int, words: int = 60) -> str:
    """Generate prose with "@@@" appended to every word."""
    return " ".join(f"{word}@@@" for word in generate_prose(seed, words).split())


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` random words with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def with_conflicting_columns(df):
    """Add columns whose names collide with the jobs' output and intermediate columns."""
    return df.select("*", *[lit("extra").alias(name) for name in _CONFLICTING_COLUMNS])


EDGE_CASE_DOCUMENTS = [
    (0, None),
    (1, ""),
    (2, " \t\r\n"),
    (3, "word"),
    (4, generate_prose(4, 60)),
    (4, generate_prose(4, 60)),
    (5, generate_prose(4, 60)),
    (5, generate_prose(5, 80)),
    (None, generate_prose(6, 70)),
    (None, None),
    (-(2**63), generate_prose(7, 30_000)),
    (2**63 - 1, "x" * 20_000),
    (
        8,
        "İstanbul'da ΟΔΟΣ e\u0301 日本語 🙂\u00a0it's 12,5% \x00 <|endoftext|> ª µ ß!? ''s",
    ),
]
