"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's  ONE, they'll say.\n\nTwo...  three,\tfour. ",
    "déjà vu, À É 文字 🙂🙂 é ́x İ ΟΔΟΣ. ß",
    "no  break  wide  \x85 \x1c \x00 end　\n",
    "<|endoftext|> x<|startoftext|>, 1234567 3.14, 'S 're a.b,c",
    "a" * 3001,
    "ab" * 1500 + " " * 300 + "=" * 777,
]
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted selected log_weight sample_key label count rank size ids decoded fingerprint "
    "removed kept items row chosen bucket start length piece n_tokens component_id key __"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with Zipf-like frequencies."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru ta vé shi or un".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples, or from texts with their index as ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def make_dirty_documents(spark: SparkSession) -> DataFrame:
    """Build documents with a duplicate row, a duplicate ID, nulls and conflicting column names."""
    rows = [
        (1, "same row"),
        (1, "same row"),
        (2, "short"),
        (2, "the longer text"),
        (2, None),
    ]
    docs = make_documents(spark, [*rows, (None, "no id"), (-3, None)])
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "a.b": expr("map(1, 2)")
    }
    return docs.withColumns(extra_columns)


# Expected result of deduplicating the dirty documents by doc_id.
EXPECTED_TEXT_BY_ID = {1: "same row", 2: "the longer text", -3: None}


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}
