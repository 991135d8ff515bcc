"""Prune a warehouse to the rows relevant to a few projects before any shuffle.

Only kits reference a project, so keys are propagated from table to table and applied as scan
filters. Rows with duplicate keys can conflict and are deduplicated later, so all rows of a key are
kept if any of them is in scope. The filters are only an optimization: datasets apply their own
rules afterwards, and projects with too many keys to collect fall back to the full warehouse.
"""

from pyspark.sql import DataFrame

from gutlake.functions.ids import extract_sample_id, sampling_of, stem
from gutlake.operators.filters import (
    TooManyKeys,
    collect_distinct_keys,
    may_start_with,
    null_safe_isin,
)
from gutlake.plans.assays import ASSAYS
from gutlake.plans.cohorts import PETS, Kind, ProjectIds, project_filter
from gutlake.sources.schemas import TABLES
from gutlake.sources.warehouse import Warehouse

# Maps a table name to the values to keep in its first column.
KeysByTable = dict[str, set]


def scope_to_sample_table(
    warehouse: Warehouse, kind: Kind, projects: ProjectIds
) -> Warehouse:
    """Filter the warehouse to the rows needed for the projects' sample table."""
    if projects is None:
        return warehouse
    try:
        keys, animal_ids = _collect_enrolled_keys(warehouse, kind, projects)
        if kind is PETS:
            keys = _collect_pet_sample_keys(warehouse, keys[kind.members], animal_ids)
        else:
            keys |= _collect_farm_sample_keys(warehouse, animal_ids) | {
                "projects": set(projects)
            }
    except TooManyKeys:
        return warehouse
    return warehouse.replacing(_filter_tables_by_keys(warehouse, keys))


def scope_to_matrix(
    warehouse: Warehouse, kind: Kind, projects: ProjectIds, by_visit: bool = False
) -> Warehouse:
    """Filter the warehouse for the projects' OTU matrix, selecting counts by animal or by visit."""
    if projects is None:
        return warehouse
    try:
        keys, animal_ids = _collect_enrolled_keys(warehouse, kind, projects)
    except TooManyKeys:
        return warehouse
    sample_id = extract_sample_id("SampleID")
    if by_visit:
        owner_expr = sampling_of(sample_id)
        owner_ids = keys[kind.members]
    else:
        owner_expr = kind.animal_of(sample_id)
        owner_ids = animal_ids
    # The prefix filter is logically redundant, but only it can be pushed down to the source.
    in_scope = may_start_with("SampleID", owner_ids) & null_safe_isin(
        "Owner", owner_ids
    )
    counts = warehouse.rows("otucount").withColumn("Owner", owner_expr).filter(in_scope)
    return warehouse.replacing(
        _filter_tables_by_keys(warehouse, keys) | {"otucount": counts}
    )


def _collect_enrolled_keys(
    warehouse: Warehouse, kind: Kind, projects: ProjectIds
) -> tuple[KeysByTable, set]:
    """Collect the projects' kit and member (farm animal or pet visit) keys, plus the animal IDs."""
    (kit_ids,) = collect_distinct_keys(
        warehouse.rows(kind.kits).filter(project_filter(projects)), "KitID"
    )
    kit_members = warehouse.rows(kind.members).filter(null_safe_isin("KitID", kit_ids))
    member_ids, animal_ids = collect_distinct_keys(
        kit_members, kind.member_key, "AnimalID"
    )
    return {kind.kits: kit_ids, kind.members: member_ids}, animal_ids


def _collect_farm_sample_keys(warehouse: Warehouse, animal_ids: set) -> KeysByTable:
    sequenced = warehouse.rows("microbiome").withColumn(
        "Specimen", stem("SampleID", "M")
    )
    in_scope = sequenced.filter(null_safe_isin("AnimalID", animal_ids))
    sample_ids, specimen_ids = collect_distinct_keys(in_scope, "SampleID", "Specimen")
    return {"microbiome": sample_ids} | {
        assay.table: specimen_ids
        | {f"{specimen_id}-{assay.letter}" for specimen_id in specimen_ids}
        for assay in ASSAYS
    }


def _collect_pet_sample_keys(
    warehouse: Warehouse, project_visit_ids: set, pet_ids: set
) -> KeysByTable:
    """Collect sample and visit keys. Kits stay unfiltered, as a pet's visits can be in any kit."""
    sequenced = warehouse.rows("microbiome").withColumn(
        "Visit", sampling_of(stem("SampleID", "M"))
    )
    in_scope = sequenced.filter(
        null_safe_isin("AnimalID", pet_ids) | null_safe_isin("Visit", project_visit_ids)
    )
    sample_ids, visit_ids = collect_distinct_keys(in_scope, "SampleID", "Visit")
    return {"microbiome": sample_ids, PETS.members: project_visit_ids | visit_ids}


def _filter_tables_by_keys(
    warehouse: Warehouse, keys: KeysByTable
) -> dict[str, DataFrame]:
    return {
        name: warehouse.rows(name).filter(
            null_safe_isin(TABLES[name].columns[0], values)
        )
        for name, values in keys.items()
    }
