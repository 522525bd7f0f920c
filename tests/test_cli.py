from __future__ import annotations

from datetime import date

import pytest

from hiremart.cli import main
from hiremart.sources.deliveries import star_to_delivery, write_delivery
from hiremart.tables import AUDIT_LOG, FLAT_MART, SNAPSHOT
from tests.builders import make_change_record, write_dataset
from tests.comparison import assert_rows
from tests.example import build_example_star


def test_steps_are_listed_in_order(capsys):
    assert main(["steps"]) == 0
    names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert (len(names), names[0], names[-1]) == (
        6,
        "create_tables_dw",
        "update_opportunity_mart",
    )


def test_rejects_unknown_step(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["build", "--warehouse", str(tmp_path), "--step", "refresh"])


def test_resume_rebuild_update_and_query_after_failed_build(
    spark, warehouse, tmp_path, capsys
):
    warehouse_args = ["--warehouse", warehouse.root.uri]
    build_args = [
        "build",
        *warehouse_args,
        "--delivery",
        str(tmp_path / "delivery"),
        "--as-of",
        "2024-02-01",
    ]
    assert main(build_args) == 1

    write_delivery(
        spark, star_to_delivery(build_example_star(spark)), str(tmp_path / "delivery")
    )
    assert main([*build_args, "--resume"]) == 0
    assert warehouse.read(SNAPSHOT).first().snapshot_date == date(2024, 2, 1)
    first_build_rows = warehouse.read(FLAT_MART).collect()

    assert main([*build_args, "--step", "load_schema_dw", "--step", "flat_mart"]) == 0
    assert_rows(warehouse.read(FLAT_MART), first_build_rows)
    assert warehouse.read(AUDIT_LOG).count() == 2 + 8 + 2

    batch_dir = write_dataset(
        tmp_path, {"posting_changes": [make_change_record(1, "delete", 8)]}
    )
    assert main(["update", *warehouse_args, batch_dir]) == 0
    statement = "SELECT count(*) FROM flat_mart.job_postings JOIN fact_job_postings USING (job_id)"
    assert main(["sql", *warehouse_args, statement]) == 0
    assert "|7 " in capsys.readouterr().out
