"""Small synthetic corpora for testing the text operators."""

import random
import re

from trinket.sources.tables import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "a b c d",
    "a\x00b \x1c c\xa0d\u2003e \x85",
    "\ufeffÄpfel ß 漢字 😀😀 e\u0301 İ",
    "x\nx\n\n\n \n \nx\r\nx",
    "#*$ %&| <> " * 30,
    "go " * 400,
    "z" * 30_000,
]


def documents(spark, texts, sources=("web",), langs=("en",), ids=None):
    """Build a ``documents`` DataFrame in three partitions, cycling through sources and languages."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            langs[i % len(langs)],
            sources[i % len(sources)],
            text and len(text) or 0,
        )
        for i, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def generate_text(seed, n_words, vocab_size=100_000):
    """Generate a text of alphabetic words sampled uniformly from a vocabulary."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def words(text):
    return WORD_PATTERN.findall(text or "")


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(df))
