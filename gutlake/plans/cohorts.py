"""Map animals to projects. A project has kits, and each kit groups animals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from gutlake.functions.ids import drop_last_chars
from gutlake.sources.schemas import TABLES
from gutlake.sources.warehouse import Warehouse

# Project IDs to process; None selects all projects.
ProjectIds = Sequence[str] | None


@dataclass(frozen=True)
class Kind:
    """A study kind: its tables and the length of the suffix after the animal ID in a sample ID."""

    name: str
    kits: str
    members: str
    sample_tail: int

    @property
    def member_key(self) -> str:
        return TABLES[self.members].key

    def animal_of(self, sample_id: Column | str) -> Column:
        return drop_last_chars(sample_id, self.sample_tail)


PROD = Kind("prod", "kits_prod", "animals_prod", sample_tail=1)
PETS = Kind("pets", "kits_pets", "animals_pets", sample_tail=4)
KINDS = {kind.name: kind for kind in (PROD, PETS)}


def explode_by_kind(sample_id: Column | str) -> Column:
    """Generate a ``(Kind, AnimalID)`` row per kind, since a sample ID doesn't encode its kind."""
    candidates = [
        struct(lit(name).alias("Kind"), kind.animal_of(sample_id).alias("AnimalID"))
        for name, kind in KINDS.items()
    ]
    return inline(array(*candidates))


def project_filter(projects: ProjectIds) -> Column:
    project_id = col("ProjectID")
    return (
        project_id.isNotNull() if projects is None else project_id.isin(list(projects))
    )


def join_animals_to_kits(warehouse: Warehouse, kind: Kind) -> DataFrame:
    """Left join all farm animals or pet visits to their kits, including those without a project."""
    return warehouse.table(kind.members).join(
        warehouse.table(kind.kits), "KitID", "left"
    )


def members(
    warehouse: Warehouse,
    kind: Kind,
    *columns: str,
    projects: ProjectIds = None,
    finite: bool = False
) -> DataFrame:
    """Return one row per farm animal or pet visit whose kit belongs to one of the projects.

    The result has ``ProjectID`` and ``columns``, which may come from the member or kit table.
    """
    member_cols = [
        name
        for name in columns
        if name in TABLES[kind.members].columns and name != "KitID"
    ]
    kit_cols = [name for name in columns if name not in TABLES[kind.members].columns]
    kits = warehouse.table(kind.kits, "KitID", "ProjectID", *kit_cols).filter(
        project_filter(projects)
    )
    member_rows = warehouse.table(kind.members, "KitID", *member_cols, finite=finite)
    return member_rows.join(kits, "KitID").select("ProjectID", *columns)


def get_cohort(
    warehouse: Warehouse, kind: Kind, projects: ProjectIds = None
) -> DataFrame:
    """Return distinct ``(ProjectID, AnimalID)`` pairs.

    A pet can belong to several projects, and its ``AnimalID`` can be null.
    """
    animals = members(warehouse, kind, "AnimalID", projects=projects)
    return animals if kind.member_key == "AnimalID" else animals.distinct()
