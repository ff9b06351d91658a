"""The SQL that the database job sends, run in this process on made-up rows."""

from __future__ import annotations

import duckdb

from flowcase.sinks.jdbc import append_run_statement
from flowcase.sources.jdbc import range_conditions, range_starts_query


def test_ranges_hold_every_row_once_and_are_of_similar_size():
    con = duckdb.connect()
    con.execute("CREATE TABLE orders AS SELECT CASE WHEN i < 900 THEN i ELSE i * 1000000 END AS id FROM range(1000) t(i)")
    con.execute("INSERT INTO orders VALUES (NULL), (-5)")
    conditions = range_conditions("id", [r[0] for r in con.execute(range_starts_query("orders", "id", 8)).fetchall()])
    sizes = [con.execute(f"SELECT COUNT(*) FROM orders WHERE {c}").fetchone()[0] for c in conditions]
    assert len(sizes) == 8 and sum(sizes) == 1002 and max(sizes) <= 127
    assert range_conditions("id", []) == range_conditions("id", [7]) == ["1 = 1"]


def test_a_repeated_run_or_task_adds_no_second_row():
    con = duckdb.connect()
    for table in ("totals", "staging"):
        con.execute(f"CREATE TABLE {table} (customer TEXT, total_value DOUBLE, run_id TEXT)")
    statement = append_run_statement("totals", "staging", ["customer"], ["total_value"])
    for run, task_runs in (("may", 1), ("may", 1), ("june", 2)):
        for _ in range(task_runs):
            con.execute("INSERT INTO staging VALUES ('ann', 5, $1), (NULL, 2, $1)", [run])
        con.execute(statement, [run, run])
    rows = con.execute("SELECT * FROM totals ORDER BY run_id DESC, customer NULLS LAST").fetchall()
    assert rows == [("ann", 5, "may"), (None, 2, "may"), ("ann", 5, "june"), (None, 2, "june")]
