"""Tests for rolling up OTU counts by taxon."""

from gutlake import session
from gutlake.crosscheck import load_statement
from gutlake.ecology.composition import taxon_rollup
from tests.helpers import assert_same_rows, max_partition_rows, run_sql


def test_rollup_keeps_partition_size_bounded(spark, tables, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 700, raising=False)
    folder = tables(
        otucount=[(f"A{n}C-M", otu, n + 1) for n in range(1200) for otu in "ab"],
        taxonomy=[(otu,) * 8 for otu in "ab"],
    )

    taxa = taxon_rollup(spark, folder)

    assert max_partition_rows(taxa) < 2 * 700
    assert_same_rows(taxa.toArrow(), run_sql(folder, load_statement("taxon_rollup")))
