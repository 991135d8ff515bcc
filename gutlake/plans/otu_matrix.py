"""Build a project's OTU-by-sample matrix, with one column per sample."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, expr, posexplode

from gutlake.functions.ids import sampling_of
from gutlake.functions.literals import text_array
from gutlake.functions.names import quoted
from gutlake.operators.arrow import spread
from gutlake.operators.reshape import collect_pivot_labels
from gutlake.plans import scope
from gutlake.plans.cohorts import PETS, Kind, ProjectIds, members
from gutlake.plans.otu_tables import filter_classified_otus, tally, filter_valid_counts
from gutlake.sources.schemas import RANKS, matrix_samples, matrix_schema
from gutlake.sources.warehouse import Warehouse
from gutlake.storage import materialize

# Spark plans and compiles a pivot column by column, which takes minutes for thousands of samples.
PIVOTED_SAMPLES = 300
CELLS_PER_TASK = 8_000_000


def otu_matrix(
    warehouse: Warehouse,
    kind: Kind,
    projects: ProjectIds,
    strict: bool = False,
    by_otu: bool = False,
    max_samples: int | None = None,
) -> DataFrame:
    """Return one row per OTU: zero-filled sample columns in ascending order, then taxonomic ranks.

    A pet's samples from other projects are included unless ``strict`` is set. ``by_otu``
    range-partitions and sorts the rows by OTU. Exceeding ``max_samples``, if set, raises an error.
    """
    by_visit = strict and kind is PETS
    warehouse = scope.scope_to_matrix(warehouse, kind, projects, by_visit)
    if by_visit:
        join_key = kind.member_key
        owner_id = sampling_of("SampleID")
    else:
        join_key = "AnimalID"
        owner_id = kind.animal_of("SampleID")
    cohort = members(warehouse, kind, join_key, projects=projects)
    cells = tally(filter_valid_counts(warehouse.rows("otucount"))).select(
        "OTU", "SampleID", "Value"
    )
    cohort_cells = filter_classified_otus(
        warehouse, cells.join(cohort, owner_id == col(join_key), "left_semi")
    )
    return pivot_cells(
        materialize(cohort_cells), warehouse.table("taxonomy"), by_otu, max_samples
    )


def pivot_cells(
    cells: DataFrame,
    taxonomy: DataFrame,
    by_otu: bool = False,
    max_samples: int | None = None,
) -> DataFrame:
    """Pivot ``(OTU, SampleID, Value)`` into a matrix. Missing cells become 0; null ranks stay null.

    ``cells`` is read more than once and should be materialized.
    """
    samples = collect_pivot_labels(cells, "SampleID", max_samples or math.inf)
    if len(samples) > PIVOTED_SAMPLES:
        return _pivot_wide_matrix(cells, taxonomy, samples, by_otu)
    # Sample IDs may differ only by case, so pivot on position and rename the columns at the end.
    positions = list(range(1, len(samples) + 1))
    schema = matrix_schema(samples)
    matrix = (
        cells.withColumn(
            "Position", array_position(text_array(samples), col("SampleID"))
        )
        .join(taxonomy, "OTU")
        .groupBy("OTU", *RANKS)
        .pivot("Position", positions)
        .sum("Value")
        .selectExpr(
            "OTU", *(f"coalesce(`{pos}`, 0D)" for pos in positions), *map(quoted, RANKS)
        )
        .toDF(*schema.names)
        .to(schema)
    )
    return matrix.orderBy("OTU") if by_otu else matrix


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a matrix to long format with a fixed schema, keeping zero values."""
    sample_cols = matrix_samples(matrix.schema)
    values = array(*map(quoted, sample_cols.values())).cast("array<double>")
    cells = matrix.select("OTU", posexplode(values).alias("Position", "Value"), *RANKS)
    sample_id = text_array(sample_cols)[col("Position")]
    return cells.select("OTU", sample_id.alias("SampleID"), "Value", *RANKS)


def build_sparse_rows(
    cells: DataFrame, taxonomy: DataFrame, *matrix_keys: str
) -> DataFrame:
    """Return one row per matrix and OTU, with its taxonomic ranks and a ``Cells`` array."""
    cells_agg = expr(
        "collect_list(named_struct('label', SampleID, 'value', Value)) AS Cells"
    )
    return cells.groupBy(*matrix_keys, "OTU").agg(cells_agg).join(taxonomy, "OTU")


def build_dense_columns(batch: pa.Table | pa.RecordBatch, samples: list[str]) -> list:
    """Convert a batch from :func:`build_sparse_rows` to dense matrix columns in schema order."""
    return [
        batch["OTU"],
        *spread(batch["Cells"], samples),
        *(batch[rank] for rank in RANKS),
    ]


def _pivot_wide_matrix(
    cells: DataFrame, taxonomy: DataFrame, samples: list[str], by_otu: bool
) -> DataFrame:
    """Pivot a wide matrix by partitioning on OTU and densifying each partition with NumPy."""
    schema = matrix_schema(samples)
    column_names = schema.names
    num_partitions = math.ceil(
        cells.select("OTU").distinct().count() * len(samples) / CELLS_PER_TASK
    )

    def densify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                build_dense_columns(batch, samples), names=column_names
            )

    sparse_rows = build_sparse_rows(cells, taxonomy)
    if by_otu:
        partitioned = sparse_rows.repartitionByRange(
            num_partitions, "OTU"
        ).sortWithinPartitions("OTU")
    else:
        partitioned = sparse_rows.repartition(num_partitions, "OTU")
    return partitioned.mapInArrow(densify_batches, schema)
