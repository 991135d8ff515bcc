"""Test the query plan for reading an upserted table."""

from gutlake.sinks.upserts import UpsertTable
from tests.helpers import sorted_tuples


def test_read_merges_versions_with_single_sort(spark, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path), "key long, value string", ["key"])
    for version in (0, 1):
        updates_df = spark.range(version, version + 2)
        table.upsert(
            updates_df.selectExpr("id AS key", f"'v{version}' AS value"), version
        )

    table.read().explain()

    assert capsys.readouterr().out.count("Sort [") == 1
    assert sorted_tuples(table.read()) == [(0, "v0"), (1, "v1"), (2, "v1")]
