"""Find pet projects that share animals and therefore have overlapping tables and results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gutlake.operators.graph import connected_components
from gutlake.operators.joins import with_group_totals
from gutlake.plans.cohorts import PETS, get_cohort
from gutlake.sources.warehouse import Source, open_warehouse
from gutlake.storage import materialize


def projects_linked_by_pets(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each pet project to a connected component of projects linked by shared pets."""
    warehouse = open_warehouse(spark, source)
    enrollments = get_cohort(warehouse, PETS).dropna()
    # Linking a pet's projects to its minimum ProjectID gives the same components as all pairs.
    pet_aggs = expr("min(ProjectID) AS Hub"), expr("count(*) AS Projects")
    shared_pets = materialize(
        with_group_totals(enrollments, ["AnimalID"], *pet_aggs).filter("Projects > 1")
    )
    components = connected_components(shared_pets.select("ProjectID", "Hub").distinct())
    projects = materialize(
        warehouse.table(PETS.kits, "ProjectID")
        .dropna()
        .distinct()
        .join(shared_pets.groupBy("ProjectID").count(), "ProjectID", "left")
        .join(components.toDF("ProjectID", "Component"), "ProjectID", "left")
        .join(warehouse.table("projects", "ProjectID", "Client"), "ProjectID", "left")
        .selectExpr(
            "*",
            "zeroifnull(count) SharedPets",
            "coalesce(Component, ProjectID) GroupID",
        )
    )
    group_aggs = expr("count(*) AS GroupSize"), expr(
        "count(DISTINCT Client) AS GroupClients"
    )
    return with_group_totals(projects, ["GroupID"], *group_aggs).select(
        "ProjectID", "SharedPets", "GroupID", "GroupSize", "GroupClients"
    )
