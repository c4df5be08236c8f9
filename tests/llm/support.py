"""Small test corpora. All texts are synthetic, including the offensive and malformed ones."""

import random
import re

from pyspark.sql.functions import create_map, lit

from swipewatch.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "  TWO\twords\n",
    "1234 -- 5.6",
    "It's 10 o'clock, they'd say!!",
    "café café ÉCOLE İstanbul ΟΔΟΣ ́alone",
    "no break wide\x85next\x1cfile \x00 nul",
    "日本語のテキスト 🙂🙂 עברית",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "x" * 5_000,
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    id key row content digest salt lane lanes size rows copies repeat score predicted features label
    fold probability fingerprint component_id keep_id n_tokens lang_pred start offset count a.b
""".split()


def prose(
    draw: random.Random, words: int, syllables: str = "an er in on th st ou ly"
) -> str:
    """Generate sentences of random words built from ``syllables``."""
    syllable_list = syllables.split()
    tokens = [
        "".join(draw.choices(syllable_list, k=draw.randint(1, 4)))
        + draw.choice([""] * 9 + [",", "."])
        for _ in range(words)
    ]
    return " ".join(tokens).capitalize()


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return [
        word.decode() for word in re.findall(rb"\S+", (text or "").encode().lower())
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return create_small_df(spark, padded_rows, DOCUMENT_SCHEMA)


def make_edge_case_rows(long_doc_words=30_000):
    """Return (id, text) pairs with edge-case and long texts, a duplicate row and id, null ids."""
    draw = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(draw, long_doc_words),
        *(prose(draw, 9 * n) for n in range(1, 20)),
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[-1],
        (3, "another text"),
        (None, "no id"),
        (None, "one"),
        (-7, "one"),
    ]


def with_conflicting_columns(docs):
    columns = [
        create_map(lit("name"), lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    ]
    return docs.select("*", *columns)
