"""Run each operator on a directory of ``documents``, ``labels`` and ``embeddings`` tables.

The results have one compact row per document, with digests in place of texts and token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gutlake.llm.bpe import round_trip
from gutlake.llm.corpus import held_out, table
from gutlake.llm.jaccard import find_near_duplicate_groups
from gutlake.llm.language_model import fit_kneser_ney, score_texts
from gutlake.llm.lexicon import get_tokenizer_path
from gutlake.llm.neighbours import nearest_neighbours
from gutlake.llm.packing import tokenize_and_split, pack
from gutlake.llm.quality import fit_log_ratios, resample
from gutlake.llm.repeats import remove_repeats
from gutlake.llm.token_files import read_token_files, with_checksums, write_token_files
from gutlake.llm.toxicity import fit_toxicity, score_toxicity
from gutlake.storage import unique_scratch_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return importance weights and selection flags, targeting documents labelled high quality."""
    docs = table(spark, data_dir, "documents")
    resampled = resample(docs, fit_log_ratios(docs, table(spark, data_dir, "labels")))
    return resampled.select("doc_id", "log_weight", "sample_key", "selected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out(3))))
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and their decoded bytes."""
    return round_trip(
        table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_RANKS_FILE)
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate byte and span counts, and a digest of the remaining text."""
    return remove_repeats(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's token offset and checksum."""
    output_dir = unique_scratch_path(spark, "token-files")
    docs = table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=2
    )
    return with_checksums(read_token_files(spark, output_dir)).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram log probability, holding out a fifth from training."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out(5))
    model = fit_kneser_ney(docs.filter("NOT held_out"))
    train_tokens = lit(model[0].occurrences).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, find the top 20 of all vectors by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence id and offset."""
    docs = table(spark, data_dir, "documents")
    return pack(
        tokenize_and_split(
            docs, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=0, ids=False
        )
    )
