"""Tests for writing and listing the matrices of many projects."""

import pyarrow.parquet as pq

from gutlake.sinks.matrix_files import compute_matrix_digests, write_matrices
from gutlake.sources.schemas import RANKS
from gutlake.sources.warehouse import Warehouse
from gutlake.storage import list_folder
from tests.helpers import executed_plan, with_row_counter, sorted_tuples

CELL_SCHEMA = (
    "ProjectID string, Folder string, SampleID string, OTU string, Value double"
)


def test_digests_detect_swapped_values_without_collect_list(spark, tables):
    taxonomy = Warehouse.from_parquet(spark, tables(taxonomy=[("o1",)])).table(
        "taxonomy"
    )
    values = {"P1": (1.0, 2.0), "P2": (1.0, 2.0), "P3": (2.0, 1.0)}
    cells = [
        (p, p, sample, "o1", value)
        for p in values
        for sample, value in zip("AB", values[p])
    ]

    digests = compute_matrix_digests(
        spark.createDataFrame(cells, CELL_SCHEMA), taxonomy
    )

    (_, baseline), (_, identical), (_, swapped) = sorted_tuples(digests)
    assert baseline == identical != swapped
    assert "collect_list" not in executed_plan(digests)


def test_single_and_multi_file_matrices_overwrite_existing_folders(
    spark, tables, tmp_path
):
    taxonomy = Warehouse.from_parquet(spark, tables(taxonomy=[("o1",), ("o2",)])).table(
        "taxonomy"
    )
    cells = [(f"P{n}", f"P{n}", "A", "o2", float(n)) for n in range(12)]
    cells += [("P1", "P1", "B", "o1", 5.0), ("P2", "P2", "A", "unknown", 5.0)]

    for _ in range(2):
        write_matrices(
            spark.createDataFrame(cells, CELL_SCHEMA), taxonomy, str(tmp_path), 2
        )

    def read_parts(folder: str) -> list[list[dict]]:
        paths = sorted((tmp_path / folder).iterdir())
        return [
            pq.read_table(path).drop_columns(list(RANKS)).to_pylist() for path in paths
        ]

    assert read_parts("P1") == [
        [{"OTU": "o1", "A": 0, "B": 5}],
        [{"OTU": "o2", "A": 1, "B": 0}],
    ]
    assert all(read_parts(f"P{n}") == [[{"OTU": "o2", "A": n}]] for n in range(2, 12))
    assert len(list(tmp_path.glob("_superseded/*/P*"))) == 12


def test_summary_includes_digests_of_known_otus_without_extra_scan(
    spark, tables, tmp_path
):
    taxonomy = Warehouse.from_parquet(spark, tables(taxonomy=[("o1",), ("o2",)])).table(
        "taxonomy"
    )
    rows = [
        ("P1", "P1", f"S{n}", otu, 1.0 + n) for n in range(20) for otu in ("o1", "o2")
    ]
    rows += [("P1", "P1", "T", "unknown", 5.0), ("P1", "P1", "U", None, 5.0)]
    rows += [("P2", "P2", "A", "unknown", 5.0)]
    cells, rows_read = with_row_counter(
        spark.createDataFrame(rows, CELL_SCHEMA).coalesce(1)
    )

    summary = sorted_tuples(write_matrices(cells, taxonomy, str(tmp_path)))

    assert rows_read.value <= 3 * len(rows)
    lineage_hash = f"xxhash64(to_json(struct({', '.join(RANKS)})))"
    matched_df = cells.join(taxonomy, "OTU")
    (digest,) = matched_df.selectExpr(
        f"bit_xor(xxhash64(OTU, SampleID, Value, {lineage_hash}))"
    ).first()
    assert summary == [("P1", 2, 22, 40, 420.0, digest)]
    assert sorted_tuples(compute_matrix_digests(cells, taxonomy)) == [("P1", digest)]


def test_list_folder_preserves_special_characters(spark, tmp_path):
    assert list_folder(spark, str(tmp_path)) == []
    names = [" a, b", "Wave=1", "c%20d", "e\nf"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(list_folder(spark, str(tmp_path))) == names
