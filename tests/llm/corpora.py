"""Small synthetic corpora for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "Ünï çödé 漢字 🙂 nbsp \x00 nul",
    "a " * 30_000,
    "b" * 70_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label predicted address payload size leaf tokens place slice row identity node digest "
    "bucket class_id sketch hash group code scale shard block epoch domain n_pseudonyms"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate text by sampling words from a long-tailed distribution."""
    rng = random.Random(seed)
    return " ".join(word(int(vocab_size ** rng.random())) for _ in range(num_words))


def word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in str(word_id)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{seed}x{i}"], [words[pos], "extra"]]
        )
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS).coalesce(2)


def with_conflicting_columns(df):
    extra_cols = (
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_cols)


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}
