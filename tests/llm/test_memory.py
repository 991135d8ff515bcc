"""Tests that a task's memory outside the JVM heap stays bounded and is released on completion."""

import re
from pathlib import Path

import pyarrow as pa

from gutlake.llm.lexicon import BLOCK_BYTES
from gutlake.llm.packing import pack
from gutlake.llm.tasks import rebatch_by_bytes


def resident_megabytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_freed_memory_is_returned_to_os_when_task_ends():
    for _ in rebatch_by_bytes([pa.record_batch({"text": ["a"]})]):
        # The few live buffers fragment the heap, so it can't shrink by trimming the top.
        live_buffers = [b"x" * (32 << 10) for _ in range(4001)][::100]
        task_rss_mb = resident_megabytes()
    assert len(live_buffers) == 41 and resident_megabytes() < task_rss_mb - 64


def test_splitter_input_batches_are_bounded_by_block_size(spark):
    def record_batch_sizes(batches):
        for batch in batches:
            sizes = pa.array([batch.nbytes] * len(batch))
            yield pa.record_batch({"doc_id": batch["id"], "batch_bytes": sizes})

    texts = spark.range(0, 1000, 1, 1).selectExpr(
        "id", "repeat(string(id % 10), 20000) AS text"
    )
    pieces = texts.mapInArrow(record_batch_sizes, "doc_id long, batch_bytes long")
    rows = pack(pieces.selectExpr("*", "0 AS piece", "2048 AS length")).collect()
    assert (
        len(rows) == 1000 and max(row.batch_bytes for row in rows) < 1.5 * BLOCK_BYTES
    )
