"""The six pipeline steps that load a delivery into the star schema and build the three marts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from hiremart.functions.fields import FIELD_PATTERNS, FieldPatterns
from hiremart.loading.strict import create_tables, load_strictly, build_outcome_report
from hiremart.loading.tolerant import load_delivery, build_load_report
from hiremart.marts.flat import build_flat_mart
from hiremart.marts.opportunity import build_snapshot, refresh_snapshot
from hiremart.marts.skills import KEY_SOURCE_COLUMNS, build_skills_mart
from hiremart.plans.incremental import apply_incremental_batch
from hiremart.quality.reports import mart_previews, tier_report
from hiremart.sources.deliveries import DeliveryPaths, read_delivery
from hiremart.sources.warehouse import Warehouse
from hiremart.tables import (
    FLAT_MART,
    PAIRS,
    POSTINGS,
    SKILL_DEMAND,
    SKILLS_MART,
    SNAPSHOT,
    STAGING,
    Table,
)


@dataclass(frozen=True)
class Build:
    """Inputs and settings shared by the build steps.

    ``delivery``, required only by the load step, is the directory of the four CSV files or a path
    for each. ``formats`` defines their field formats. With ``quarantine``, records that are invalid
    for the star schema or the marts are quarantined instead of failing the build. ``as_of`` is set
    once, so that a build running past midnight uses a single date.
    """

    warehouse: Warehouse
    delivery: str | DeliveryPaths | None = None
    quarantine: bool = False
    as_of: date = field(default_factory=date.today)
    formats: FieldPatterns = field(default_factory=FIELD_PATTERNS.copy)


@dataclass(frozen=True)
class Step:
    """A named job and the tables whose row counts are written to the audit log after it runs.

    The job may return a lazily evaluated report on the tables it published.
    """

    name: str
    job: Callable[[Build], DataFrame | None]
    counted: tuple[Table, ...] = ()


def create_star_schema(build: Build) -> None:
    create_tables(build.warehouse)


def load_star_schema(build: Build) -> DataFrame:
    if build.delivery is None:
        raise ValueError("The load needs a delivery.")
    warehouse = build.warehouse
    spark = build.warehouse.spark
    delivery = read_delivery(spark, build.delivery)
    if not build.quarantine:
        return build_outcome_report(
            spark, load_strictly(warehouse, delivery, build.formats)
        )
    load_delivery(warehouse, delivery, {POSTINGS: KEY_SOURCE_COLUMNS}, build.formats)
    return build_load_report(warehouse)


def rebuild_flat_mart(build: Build) -> DataFrame:
    build_flat_mart(build.warehouse, build.warehouse.star())
    return mart_previews(build.warehouse, [FLAT_MART])


def rebuild_skills_mart(build: Build) -> DataFrame:
    star = build.warehouse.star()
    build_skills_mart(build.warehouse, star.postings, star.pairs, star.skills)
    return mart_previews(build.warehouse, SKILLS_MART)


def rebuild_opportunity_mart(build: Build) -> DataFrame:
    build_snapshot(build.warehouse, build.warehouse.read(POSTINGS), build.as_of)
    return tier_report(build.warehouse.read(SNAPSHOT), build.as_of)


def refresh_opportunity_mart(build: Build) -> DataFrame:
    refresh_snapshot(build.warehouse, build.warehouse.read(POSTINGS), build.as_of)
    return tier_report(build.warehouse.read(SNAPSHOT), build.as_of)


# These names identify the steps in the audit log.
REBUILD_STEPS = (
    Step("create_tables_dw", create_star_schema),
    Step("load_schema_dw", load_star_schema, (POSTINGS,)),
    Step("flat_mart", rebuild_flat_mart, (FLAT_MART,)),
    Step("skills_mart", rebuild_skills_mart, SKILLS_MART),
    Step("opportunity_mart", rebuild_opportunity_mart, (SNAPSHOT,)),
)
REFRESH_STEP = Step(
    "update_opportunity_mart", refresh_opportunity_mart, (STAGING, SNAPSHOT)
)
STEPS = (*REBUILD_STEPS, REFRESH_STEP)


def incremental_load_step(changes_df: DataFrame, new_pairs_df: DataFrame) -> Step:
    """Return a step that applies an incremental batch to an existing warehouse.

    The job function's name is recorded in the audit log's ``sql_file`` column.
    """

    def take_in_arrivals(build: Build) -> DataFrame:
        apply_incremental_batch(build.warehouse, changes_df, new_pairs_df, build.as_of)
        return tier_report(build.warehouse.read(SNAPSHOT), build.as_of)

    affected_tables = (POSTINGS, PAIRS, FLAT_MART, SKILL_DEMAND, SNAPSHOT)
    return Step("take_in_batch", take_in_arrivals, affected_tables)


def steps_named(*names: str) -> list[Step]:
    """Return the named steps in build order; an unknown name raises ``ValueError``."""
    valid_names = [step.name for step in STEPS]
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"There is no step {name!r}; choose from {', '.join(valid_names)}."
            )
    return [step for step in STEPS if step.name in names]
