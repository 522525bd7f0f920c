"""Table names, schemas and keys for the warehouse, its marts and its inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    ``columns`` maps each name to its Spark SQL type, in table order. ``key`` is the primary key,
    ``required`` lists additional non-nullable columns, and ``parents`` lists the tables whose
    primary keys are foreign keys in this table.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def attributes(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )


class StarSchema(NamedTuple):
    """DataFrames for the four star schema tables. ``pairs`` is the job-skill bridge table."""

    companies: DataFrame
    skills: DataFrame
    postings: DataFrame
    pairs: DataFrame


# Star schema tables.

COMPANIES = Table(
    "dim_company",
    {"company_id": "bigint", "company_name": "string"},
    key=("company_id",),
)
SKILLS = Table(
    "dim_skills",
    {"skill_id": "bigint", "skill_name": "string", "skill_type": "string"},
    key=("skill_id",),
)
POSTINGS = Table(
    "fact_job_postings",
    {
        "job_id": "bigint",
        "company_id": "bigint",
        "job_title_short": "string",
        "job_title_long": "string",
        "job_location": "string",
        "job_via": "string",
        "job_schedule_type": "string",
        "job_work_from_home": "boolean",
        "search_location": "string",
        "job_posted_date": "timestamp_ntz",
        "job_no_degree_mention": "boolean",
        "job_health_insurance": "boolean",
        "job_country": "string",
        "salary_rate": "string",
        "salary_year_avg": "double",
        "salary_hour_avg": "double",
    },
    key=("job_id",),
    parents=(COMPANIES,),
)
PAIRS = Table(
    "bridge_job_skills",
    {"job_id": "bigint", "skill_id": "bigint"},
    key=("job_id", "skill_id"),
    parents=(SKILLS, POSTINGS),
)

# Parent tables precede their child tables, so this is also the load order.
STAR_SCHEMA = (COMPANIES, SKILLS, POSTINGS, PAIRS)

# Data mart tables.

FLAT_MART = Table(
    "flat_mart.job_postings",
    {
        **POSTINGS.columns,
        "company_id_1": "bigint",
        "company_name": "string",
        "skills_and_types": "array<struct<skill_type:string,skill_name:string>>",
    },
    key=("job_id",),
)
MART_SKILLS = Table("skills_mart.dim_skills", SKILLS.columns, key=SKILLS.key)
MONTHS = Table(
    "skills_mart.dim_date_month",
    {
        "month_start_date": "date",
        "year": "int",
        "month": "int",
        "quarter": "int",
        "quarter_name": "string",
        "year_quarter": "string",
    },
    key=("month_start_date",),
)
SKILL_DEMAND = Table(
    "skills_mart.fact_skill_demand_monthly",
    {
        "skill_id": "bigint",
        "month_start_date": "date",
        "job_title_short": "string",
        "total_postings_count": "int",
        "onsite_postings_count": "int",
        "remote_postings_count": "int",
        "health_insurance_postings_count": "int",
        "no_degree_mention_postings_count": "int",
    },
    key=("skill_id", "month_start_date", "job_title_short"),
    parents=(MART_SKILLS, MONTHS),
)
STAGING = Table(
    "staging_job_opportunities",
    {
        "job_id": "bigint",
        "company_id": "bigint",
        "job_title_short": "string",
        "job_location": "string",
        "job_schedule_type": "string",
        "salary_year_avg": "double",
        "salary_hour_avg": "double",
        "is_remote": "boolean",
        "no_degree_required": "boolean",
        "has_health_insurance": "boolean",
        "pays_above_title_median": "boolean",
        "opportunity_score": "int",
        "opportunity_tier": "string",
    },
    key=("job_id",),
)
SNAPSHOT = Table(
    "opportunity_mart.snapshot_job_opportunity",
    {**STAGING.columns, "snapshot_date": "date"},
    key=("job_id",),
    required=("snapshot_date",),
)
SNAPSHOT_CHANGES = Table(
    "opportunity_mart.latest_changes", {"merge_action": "string", **SNAPSHOT.columns}
)

SKILLS_MART = (MART_SKILLS, MONTHS, SKILL_DEMAND)
MARTS = (FLAT_MART, *SKILLS_MART, SNAPSHOT, SNAPSHOT_CHANGES)

# Audit log tables. ``sql_file`` identifies the code that a step ran.

AUDIT_LOG = Table(
    "pipeline_run_log",
    {
        "run_id": "string",
        "step_name": "string",
        "sql_file": "string",
        "table_name": "string",
        "status": "string",
        "rows_affected": "bigint",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "duration_sec": "double",
        "error_message": "string",
    },
)
ARCHIVED_RUNS = Table("run_log", AUDIT_LOG.columns)

# Incremental inputs received between full loads.

POSTING_CHANGES = Table(
    "posting_changes",
    {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **POSTINGS.columns,
    },
)
NEW_PAIRS = Table("new_job_skills", {**PAIRS.columns, "received_at": "timestamp_ntz"})
# The latest change to each posting since the last full load. A deleted posting keeps its row as a
# tombstone, so that an older, late-arriving change cannot reinsert it.
APPLIED_CHANGES = Table(
    "applied_changes",
    {"job_id": "bigint", "last_change_id": "bigint"},
    key=POSTINGS.key,
)
POSTING_FILES = Table(
    "posting_files",
    {"file_name": "string", "landed_at": "timestamp_ntz", "content": "string"},
)


def get_child_tables(table: Table) -> list[Table]:
    """Return the tables that have a foreign key to ``table``."""
    return [child for child in (*STAR_SCHEMA, *MARTS) if table in child.parents]
