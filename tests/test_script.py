"""Tests for splitting and running SQL scripts."""

from decimal import Decimal

import pytest

from pannier import ScriptFailed, run_sql_script
from pannier.functions.sql import GEOHASH7, SqlFunction, temporary_functions
from pannier.operators.script import split_statements
from pannier.reports.parking import parking_by_geohash
from pannier.scripts import script_path
from tests.support import bag


@pytest.fixture
def script(tmp_path):
    def write_script(text: str):
        (tmp_path / "script.sql").write_bytes(text.encode())
        return tmp_path / "script.sql"

    return write_script


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 'a;b', \"c;d\" AS `e;f`",
        "SELECT 'it''s;', 'it\\'s;', '\\\\'",
        "SELECT r'\\', ';' AS `a``;`",
        "SELECT 1 -- it's; over\n + 1",
        "SELECT /* it's; */ /*+ REPARTITION(2) */ '--', '/*'",
        "SELECT /* outer /* inner; */ it's; still a comment */ 1",
    ],
)
def test_split_ignores_semicolons_in_comments_and_quotes(spark, statement):
    statements = split_statements(
        f"-- head; comment\n{statement};;\n{statement} -- tail;\n/* ; */"
    )
    assert [stmt.text for stmt in statements] == [statement, statement]
    assert (statements[0].line, statements[0].keyword) == (2, "SELECT")
    assert spark.sql(statement).count() == 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_runs_statements_in_order_and_returns_last_query(
    spark, database, script, line_end
):
    text = """\ufeff-- a;b
        CREATE TEMPORARY VIEW seed AS SELECT 'a;b' AS x;
        CREATE TABLE t USING parquet AS SELECT * FROM seed;
        SELECT 'not this one';
        INSERT INTO t VALUES ('c');
        SELECT * FROM t
    """
    result_df = run_sql_script(
        spark, script(text.replace("\n", line_end)), database=database
    )
    assert (
        bag(result_df) == bag(spark.table(f"{database}.t")) == bag([("a;b",), ("c",)])
    )
    assert not result_df.isLocal()


def test_result_is_materialized_before_later_statements_run(spark, database, script):
    path = script(
        "CREATE TABLE t USING parquet AS FROM range(50); SELECT * FROM t ORDER BY id DESC; DROP TABLE t;"
    )
    assert [
        row.id for row in run_sql_script(spark, path, database=database).collect()
    ] == list(range(49, -1, -1))


def test_script_without_query_returns_no_columns(spark, script):
    assert run_sql_script(spark, script("-- nothing\nSET a=b;")).columns == []


def test_failure_stops_script_without_rollback(spark, database, script):
    path = script(
        f"USE {database};\nCREATE TABLE a (n INT);\nINSERT INTO absent VALUES (1);\nCREATE TABLE b (n INT);"
    )
    with pytest.raises(ScriptFailed, match="line 3") as exc_info:
        run_sql_script(spark, path)
    assert exc_info.value.statement.keyword == "INSERT"
    assert spark.catalog.tableExists(f"{database}.a") and not spark.catalog.tableExists(
        f"{database}.b"
    )
    assert spark.catalog.currentDatabase() == "default"


def test_assertion_query_fails_script_even_when_result_is_discarded(spark, script):
    assertion_sql = "SELECT assert_true(id < 2, 'too many') FROM range(3);"
    with pytest.raises(ScriptFailed, match="too many"):
        run_sql_script(spark, script(assertion_sql + "SELECT 1;"))
    with pytest.raises(ScriptFailed, match="too many"):
        run_sql_script(spark, script(assertion_sql), keep_result=False)


@pytest.mark.parametrize(
    "label",
    [
        "riders' fares",
        "cash; -- all",
        "a\\n \\",
        ":other ${java.home}",
        "'); DROP TABLE t",
    ],
)
def test_parameters_are_bound_as_literals(spark, database, script, label):
    path = script(
        "CREATE TABLE IDENTIFIER(:name) AS SELECT :label AS label, :amount AS amount;"
        "INSERT INTO IDENTIFIER(:name) SELECT :label, :amount;"
        "SELECT IDENTIFIER(:column), amount FROM IDENTIFIER(:name);"
    )
    args = {
        "name": "t",
        "column": "label",
        "label": label,
        "amount": Decimal("2.50"),
        "unused": 1,
    }
    assert bag(run_sql_script(spark, path, args, database=database)) == bag(
        [(label, Decimal("2.50"))] * 2
    )


def test_config_is_scoped_to_script_and_result(spark, script):
    original_conf = spark.conf.getAll
    query = "SELECT int('x' || id) AS a, 4 / id AS b FROM range(${n});"
    path = script("SET spark.sql.shuffle.partitions=3; SET n=2;" + query)
    result_df = run_sql_script(spark, path, conf={"spark.sql.ansi.enabled": False})
    assert spark.conf.getAll == original_conf
    assert bag(result_df) == bag([(None, None), (None, 4.0)])


def test_preserves_caller_temp_views(spark, script):
    spark.range(1).createOrReplaceTempView("shared_name")
    path = script(
        "CREATE TEMPORARY VIEW own AS FROM shared_name; SELECT count(*) FROM own;"
    )
    for _ in range(2):
        assert (
            run_sql_script(spark, path, views={"shared_name": spark.range(5)}).first()[
                0
            ]
            == 5
        )
    assert spark.table("shared_name").count() == 1
    assert spark.catalog.dropTempView("shared_name") and not spark.catalog.tableExists(
        "own"
    )


@pytest.mark.parametrize(
    "statement", ["CREATE OR REPLACE TEMPORARY VIEW mine AS SELECT 2", "DROP VIEW mine"]
)
def test_restores_replaced_or_dropped_caller_view_after_failure(
    spark, script, statement
):
    spark.sql("CREATE TEMPORARY VIEW mine AS SELECT 1")
    with pytest.raises(ScriptFailed, match="absent"):
        run_sql_script(spark, script(f"{statement}; SELECT * FROM absent"))
    assert spark.table("mine").first()[0] == 1 and spark.catalog.dropTempView("mine")


def test_temp_functions_are_scoped_to_script(spark, script):
    ddl = (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS INT RETURN 2;"
        for name in ("mine", "its_own")
    )
    with temporary_functions(spark, SqlFunction("mine", "", "int", "1")):
        assert (
            run_sql_script(
                spark, script("".join(ddl) + "SELECT mine() + its_own()")
            ).first()[0]
            == 4
        )
        assert spark.sql("SELECT mine()").first()[0] == 1
    assert spark.sql("SHOW USER FUNCTIONS").collect() == []


def test_report_using_temp_function_restores_session_state(spark, sample_tables):
    def get_session_state():
        return [
            spark.sql(f"SHOW {kind}").collect()
            for kind in ("USER FUNCTIONS", "VIEWS", "DATABASES")
        ]

    with temporary_functions(spark, GEOHASH7._replace(body="'mine'")):
        original_state = get_session_state()
        assert parking_by_geohash(spark, sample_tables).count() > 1
        assert (
            get_session_state() == original_state
            and spark.sql("SELECT geohash7(0, 0)").first()[0] == "mine"
        )


def test_procedural_script_runs_as_single_statement(spark, script):
    path = script(
        "-- counts\nBEGIN DECLARE n = 0; WHILE n < 3 DO SET n = n + 1; END WHILE; SELECT n; END;\n"
    )
    assert run_sql_script(spark, path.as_uri()).first()[0] == 3


def test_ledger_script_retains_crlf_line_endings():
    content = script_path("payment_ledger").read_bytes()
    assert content.count(b"\r\n") == content.count(b"\n")
