"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables.

The two classifiers score every row by its text. They treat null text as empty and keep those rows.
From the third stage on, ``doc_id`` is the unique key: rows with a null ID are dropped, and rows
sharing an ID are deduplicated by keeping the longest text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from gutlake.functions.names import quoted
from gutlake.llm.corpus import deduplicate_by_doc_id, table
from gutlake.llm.jaccard import find_near_duplicate_groups
from gutlake.llm.lexicon import get_tokenizer_path
from gutlake.llm.packing import tokenize_and_split, pack
from gutlake.llm.quality import fit_log_ratios, resample
from gutlake.llm.queries import WORD_TOKENIZER_FILE
from gutlake.llm.repeats import remove_repeats
from gutlake.llm.toxicity import fit_toxicity, score_toxicity
from gutlake.operators.joins import broadcast_if_small
from gutlake.storage import materialize_as_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target."""
    log_ratios = fit_log_ratios(docs, table(spark, sf_dir, "labels"))
    return resample(_wrap_rows(docs), log_ratios).filter("selected").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled raw documents."""
    model = fit_toxicity(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(_wrap_rows(docs), model).filter("predicted = 0").select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        find_near_duplicate_groups(docs)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    deduplicated = docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    return deduplicated.select(*map(quoted, docs.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages and drop documents that become empty as a result."""
    trimmed_docs = remove_repeats(_wrap_rows(docs), whole_characters=True)
    is_unchanged = size("removed") == 0
    text = col("kept").cast("string")
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length(text))
    remaining_docs = trimmed_docs.filter(is_unchanged | (length("kept") > 0))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return remaining_docs.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    return pack(
        tokenize_and_split(docs, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=0)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared folder as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs and copy all columns to a ``row`` struct to prevent overwrites."""
    return docs.select(
        "doc_id", "text", struct(*map(quoted, docs.columns)).alias("row")
    )
