"""Detect samples with near-identical OTU sets, a sign of mixed-up or contaminated wells.

Identical OTU sets are first deduplicated by digest. MinHash LSH (Broder 1997) then generates
candidate pairs among the distinct sets, and each is verified by its exact Jaccard index.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from gutlake.operators.arrow import flatten
from gutlake.operators.joins import salted_join, with_group_totals
from gutlake.operators.resampling import generator
from gutlake.plans.abundance import build_sample_vectors
from gutlake.session import default_partition_count
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

# Probability of missing a pair exactly at the threshold. It is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.001
# The Jaccard index that unrelated samples from the same gut site rarely exceed.
BACKGROUND_SIMILARITY = 0.2
MEMBERS_PER_BLOCK = 256


def near_duplicate_samples(
    spark: SparkSession,
    source: Source,
    threshold: float = 0.8,
    min_otus: int = 20,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return sample pairs whose OTU sets have a Jaccard index of at least ``threshold``."""
    samples = materialize(
        build_sample_vectors(open_warehouse(spark, source))
        .filter(size("Otus") >= min_otus)
        .selectExpr("SampleID", "Otus", "unhex(sha2(to_json(Otus), 256)) AS Digest")
    )
    similar_pairs = materialize(_find_similar_sets(samples, threshold, block_size))
    for side in "AB":
        digest_members = samples.selectExpr(
            f"Digest AS Digest{side}", f"SampleID AS Member{side}"
        )
        similar_pairs = salted_join(
            similar_pairs, digest_members, [f"Digest{side}"], hot_key_rows=block_size
        )
    digest_buckets = samples.selectExpr(
        "SampleID AS Member", "struct(Digest, size(Otus) Otus) AS Bucket"
    )
    exact_pairs = _find_candidate_pairs(digest_buckets, block_size).selectExpr(
        "*", "Bucket.Otus Shared", "1D Jaccard"
    )
    return similar_pairs.unionByName(exact_pairs, allowMissingColumns=True).selectExpr(
        "least(MemberA, MemberB) SampleA",
        "greatest(MemberA, MemberB) SampleB",
        "Shared",
        "Jaccard",
    )


def choose_lsh_bands(num_sets: int, threshold: float) -> tuple[int, int]:
    """Return the number of hashes per band and the number of bands.

    The band size grows with ``num_sets`` so that a set collides with about one unrelated set per
    band. The band count keeps the probability of missing a pair below ``FALSE_NEGATIVE_RATE``.
    """
    hashes = max(1, math.ceil(math.log(max(num_sets, 1), 1 / BACKGROUND_SIMILARITY)))
    band_miss_rate = max(1 - threshold**hashes, FALSE_NEGATIVE_RATE)
    return hashes, math.ceil(math.log(FALSE_NEGATIVE_RATE, band_miss_rate))


def _find_similar_sets(
    samples: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    otu_sets = materialize(
        samples.groupBy("Digest").agg(
            expr("min(SampleID) AS Member"), expr("any_value(Otus) AS Otus")
        )
    )
    band_buckets = otu_sets.selectExpr(
        "Member", "transform(Otus, otu -> xxhash64(otu)) AS Tokens"
    ).mapInArrow(
        partial(_compute_band_buckets, *choose_lsh_bands(otu_sets.count(), threshold)),
        "Member string, Bucket bigint",
    )
    candidates = (
        _find_candidate_pairs(materialize(band_buckets), block_size)
        .select("MemberA", "MemberB")
        .distinct()
    )
    return (
        candidates.join(
            otu_sets.toDF("DigestA", "MemberA", "OtusA").hint("merge"), "MemberA"
        )
        .join(otu_sets.toDF("DigestB", "MemberB", "OtusB").hint("merge"), "MemberB")
        .selectExpr(
            "DigestA",
            "DigestB",
            "bigint(size(array_intersect(OtusA, OtusB))) AS Shared",
            "Shared / (size(OtusA) + size(OtusB) - Shared) AS Jaccard",
        )
        .filter(col("Jaccard") >= threshold)
    )


def _compute_band_buckets(
    hashes: int, bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each band's MinHash values to a bucket. Odd multipliers permute the 64-bit tokens."""
    minhash_coeffs, bucket_coeffs = (
        generator(0).integers(2**64, size=(2, bands, hashes, 1), dtype="uint64") | 1
    )
    for batch in batches:
        offsets, tokens = flatten(batch["Tokens"])
        tokens = tokens.to_numpy().view(np.uint64)
        for band in range(bands):
            minhashes = np.minimum.reduceat(
                minhash_coeffs[band] * tokens, offsets[:-1], axis=1
            )
            buckets = (minhashes * bucket_coeffs[band]).sum(axis=0).view(np.int64)
            yield pa.record_batch({"Member": batch["Member"], "Bucket": buckets})


def _find_candidate_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Self-join on ``Bucket`` for pairs ``MemberA < MemberB``; split large buckets into blocks."""
    with_bucket_size = with_group_totals(
        members, ["Bucket"], expr("count(*) AS Members")
    )
    num_blocks = expr(f"ceil(Members / {block_size})")
    block_assignments = with_bucket_size.filter("Members > 1").select(
        "Bucket",
        "Member",
        pmod(xxhash64("Member"), num_blocks).alias("Own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("Partner"),
    )
    join_keys = ["Bucket", "BlockA", "BlockB"]
    num_partitions = default_partition_count(members.sparkSession)
    left = block_assignments.toDF("Bucket", "MemberA", "BlockA", "BlockB").repartition(
        num_partitions, *join_keys
    )
    right = block_assignments.toDF("Bucket", "MemberB", "BlockB", "BlockA").repartition(
        num_partitions, *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("MemberA < MemberB")
        .drop("BlockA", "BlockB")
    )
