"""Checks for inconsistent labels that wrongly split or merge groups in reports."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, lower, regexp_replace

from gutlake.operators.joins import with_group_totals
from gutlake.operators.sets import union_all
from gutlake.sources.schemas import RANKS, source_name
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize

# Low-cardinality columns whose values are entered manually.
CATEGORICAL_COLUMNS = {
    "projects": ("AnimalType", "GeneticLine", "Client", "Country"),
    "kits_prod": ("Treatment", "Farm"),
    "kits_pets": ("GroupingVariable", "Value"),
    "animals_prod": ("Sex", "House"),
    "animals_pets": ("Breed", "Species", "Sex"),
    "microbiome": ("SampleLocation",),
    "histo": ("Score", "SampleLocation"),
    "geneexpression": ("TargetGene", "SampleLocation"),
    "taxonomy": ("Genus",),
}


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find categorical values that differ only in case and whitespace.

    Returns one row per spelling. ``Preferred`` is the most frequent, with ties going to the
    spelling that sorts first.
    """
    warehouse = open_warehouse(spark, source)

    def unpivot_categories(table: str) -> DataFrame:
        columns = [
            col(name).alias(source_name(name)) for name in CATEGORICAL_COLUMNS[table]
        ]
        df = warehouse.rows(table).select(lit(table).alias("TableName"), *columns)
        return df.unpivot("TableName", None, "ColumnName", "Spelling")

    group_keys = ["TableName", "ColumnName"]
    spellings = materialize(
        union_all(map(unpivot_categories, CATEGORICAL_COLUMNS))
        .dropna()
        .groupBy(*group_keys, "Spelling")
        .agg(expr("count(*) AS RowCount"))
        .withColumn("Category", lower(regexp_replace("Spelling", r"\s", "")))
    )
    categories = with_group_totals(
        spellings,
        [*group_keys, "Category"],
        expr("count(*) AS Spellings"),
        expr("min_by(Spelling, struct(-RowCount, Spelling)) AS Preferred"),
    )
    return categories.filter("Spellings > 1").select(
        *group_keys, "Spelling", "RowCount", "Preferred"
    )


def taxonomy_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find taxa with more than one parent, with OTU and read counts per parent.

    Reports that group by name alone merge these taxa; grouping by lineage keeps them separate.
    """
    warehouse = open_warehouse(spark, source)
    counts = warehouse.rows("otucount", finite=True).filter("Value > 0")
    otu_reads = counts.groupBy("OTU").agg(expr("sum(Value) AS Reads"))
    stack_args = ", ".join(
        f"'{rank.lower()}', `{rank}`, `{parent}`" for parent, rank in pairwise(RANKS)
    )
    taxon_parents = materialize(
        warehouse.table("taxonomy")
        .join(otu_reads, "OTU", "left")
        .selectExpr(
            f"stack({len(RANKS) - 1}, {stack_args}) AS (TaxonRank, Taxon, Parent)",
            "Reads",
        )
        .dropna(subset=["Taxon", "Parent"])
        .groupBy("TaxonRank", "Taxon", "Parent")
        .agg(expr("count(*) AS Otus"), expr("zeroifnull(sum(Reads)) AS Reads"))
    )
    taxa = with_group_totals(
        taxon_parents, ["TaxonRank", "Taxon"], expr("count(*) AS Parents")
    )
    return taxa.filter("Parents > 1")
