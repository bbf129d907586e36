"""Tests for the CLI and its configuration files."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import pannier
from pannier import Database, FileTable
from pannier.cli import main
from tests.support import bag, write_files

BATCH = """
database = "shop"
scripts = ["totals.sql"]
results = "rpt_*"

[[landings]]
files = "${HOME_FOLDER}/in/*.txt"
folder = "${HOME_FOLDER}/landed"

[[feeds]]
table = "sales"
files = "${HOME_FOLDER}/in/*.csv"
schema = "item INT NOT NULL, amount INT"

[conf]
landed = "${HOME_FOLDER}/landed"

[sink]
url = "jdbc:derby:${HOME_FOLDER}/sink;create=true"
"""

ITEMS = "table if not exists items (item int, name string) row format delimited fields terminated by '\\t'"

LANDED_TABLE_SCRIPTS = {
    "external table": f"create external {ITEMS} stored as textfile location '${{hivevar:landed}}';",
    "load data": f"create {ITEMS}; load data inpath '${{hivevar:landed}}' into table items;",
}

HIVE_STYLE_SCRIPT = """
set hive.exec.dynamic.partition.mode=nonstrict;
create table if not exists rpt_totals (name string, total bigint) row format delimited fields terminated by ';';
insert overwrite table rpt_totals select name, sum(amount) from sales join items using (item) group by name;
"""


@pytest.mark.parametrize("way", LANDED_TABLE_SCRIPTS)
def test_batch_config_runs_incrementally_in_separate_processes(spark, tmp_path, way):
    def run_cli() -> subprocess.CompletedProcess:
        env = os.environ | {
            "HOME_FOLDER": str(tmp_path),
            "PYTHONPATH": str(Path(pannier.__file__).parents[1]),
        }
        command = [
            sys.executable,
            "-m",
            "pannier",
            "--master",
            "local[2]",
            "run",
            "batch.toml",
        ]
        return subprocess.run(
            command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
        )

    write_files(
        tmp_path,
        {
            "batch.toml": BATCH,
            "totals.sql": LANDED_TABLE_SCRIPTS[way] + HIVE_STYLE_SCRIPT,
        },
    )
    nightly_files = [
        {"items.txt": "1\tbell\n", "a.csv": "1,5\n2,7\n"},
        {"more.txt": "2\tlamp\n", "b.csv": "1,1\n"},
    ]
    for expected_count, files in enumerate(nightly_files, start=1):
        write_files(tmp_path / "in", files)
        result = run_cli()
        assert (result.returncode, result.stdout) == (
            0,
            f"rpt_totals\t{expected_count}\n",
        ), result.stderr[-3000:]

    exported_df = (
        Database(f"jdbc:derby:{tmp_path}/sink").table("rpt_totals").read(spark)
    )
    assert bag(exported_df) == bag([("bell", 6), ("lamp", 7)])


def test_reports_unset_environment_variable(spark, tmp_path, capsys):
    assert (
        main(
            ["run", str(write_files(tmp_path, {"batch.toml": BATCH}) / "batch.toml")],
            spark,
        )
        == 1
    )
    assert "HOME_FOLDER is not set" in capsys.readouterr().err


def test_reports_unknown_config_key(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv("HOME_FOLDER", str(tmp_path))
    write_files(tmp_path, {"batch.toml": BATCH.replace("schema =", "shema =")})
    assert main(["run", str(tmp_path / "batch.toml")], spark) == 1
    assert "shema" in capsys.readouterr().err


@pytest.fixture
def stores(spark, database, tmp_path):
    spark.range(3).write.saveAsTable(f"{database}.numbers")
    config = f'[source]\ndatabase = "{database}"\n[sink]\npath = "{tmp_path}/out"\nformat = "csv"\n'
    return str(write_files(tmp_path, {"stores.toml": config}) / "stores.toml")


def test_rejected_transfer_returns_nonzero_exit_code(spark, stores, capsys):
    assert [
        main(["transfer", stores, *options], spark)
        for options in ([], [], ["--mode", "append"])
    ] == [0, 1, 0]
    assert capsys.readouterr().out == "numbers\t3\nnumbers\t6\n"


def test_generates_and_runs_job_files(spark, stores, tmp_path, capsys):
    commands = ("make-jobs", "run-jobs", "run-jobs")
    assert [
        main([command, stores, str(tmp_path / "jobs")], spark) for command in commands
    ] == [0, 0, 1]
    assert capsys.readouterr().out.startswith(
        "numbers.json\tdone\t3\nnumbers.json\tfailed\t"
    )


def test_sql_script_can_query_landed_files(spark, tmp_path):
    query = f"SELECT :mark || value AS marked FROM text.`{tmp_path}/landed`"
    write_files(tmp_path, {"in/a.txt": "x\n", "q.sql": query})
    assert main(["land", f"{tmp_path}/in/*.*", f"{tmp_path}/landed"], spark) == 0
    assert (
        main(
            [
                "sql",
                f"{tmp_path}/q.sql",
                "--arg",
                "mark==",
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert bag(FileTable(f"{tmp_path}/out").read(spark)) == bag([("=x",)])


def test_reports_are_published_by_name(spark, sample_tables, tmp_path, capsys):
    assert (
        main(
            [
                "report",
                sample_tables,
                str(tmp_path),
                "profile_trip_columns",
                "--format",
                "json",
            ],
            spark,
        )
        == 0
    )
    assert capsys.readouterr().out == "profile_trip_columns\t12\n"
