"""Synthetic text data for testing the corpus operators."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ten ru sa vé dor ni pu esh ga ñu bri tol an".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "\x00",
    "  two  spaces\r\n\nand a no-break\xa0space ",
    "日本語のテキスト🙂 ▁marked <s> <0x41> \ufeff\uffff İß",
    "a" * 30_000,
    "la " * 20_000,
]

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMNS = "id key row digest spans label score matches quality toxicity n_words n_tokens copy size a.b".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random words, about 40 words per line. Different seeds share only short n-grams."""
    rng, parts = random.Random(seed), []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = (
            rng.choices([" ", ", ", ". ", ".\n"], [34, 2, 3, 1])[0]
            if index < num_words - 1
            else "."
        )
        parts.append(
            (word.capitalize() if not parts or "." in parts[-1] else word) + separator
        )
    return "".join(parts)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def generate_overlapping_docs(
    seed: int, num_docs: int = 90
) -> list[tuple[int, str | None]]:
    """Generate documents with random ids and exact, near and substring duplicates; many share a boilerplate line."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "a" * 700,
        "ab" * 90,
        "la " * 300,
        "la " * 40,
        *(generate_text(text_seed, 150) for text_seed in range(6)),
    ]
    texts += [" ".join(rng.choices("xy", k=200)) for _ in range(6)]
    while len(texts) < num_docs:
        source = rng.choice([text for text in texts if text and len(text) > 300])
        start = rng.randrange(len(source) - 100)
        substring = source[start : start + rng.randint(60, 260)]
        parts = [
            generate_text(len(texts), 20),
            rng.choice(
                [source, replace_random_words(source, len(texts), 1), substring]
            ),
            generate_text(-1, 16),
        ]
        texts.append(rng.choice(" \n\t").join(rng.sample(parts, rng.randint(1, 3))))
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def query_corpus(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        rows = connection.execute(query).fetchall()
        return [
            dict(
                zip([column for column, *_ in connection.description], row, strict=True)
            )
            for row in rows
        ]
