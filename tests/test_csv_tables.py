"""Loading CSV files of any layout and deleting single loads, on files made up for the test."""

import datetime as dt
import os

import pytest

from loadwarden.plans import catalog, csv_tables

FILES = {
    "tanks/a.csv": "tank no,temp c\n1,20.5\n\n2,\n",
    "tanks/b.csv": 'Temp_c,tank no,note\n7,3000000000,"hot, ""very"""\nNaN,4\n',
    "tanks/head.csv": "tank no,temp c\n",
    "tanks/twice.csv": "tank no,Tank_no\n1,2\n",
    "tanks/wide.csv": "tank no,temp c\n1,2,3\n",
    "tanks/own id.csv": "id,temp c\n1,2\n",
    "huge/n.csv": "n,blank,spaced\n" + "9" * 45 + ",, 1\n",
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    for name, text in FILES.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_text(text)
    database = "exports_" + root.name.replace("-", "_")
    catalog.create_database(spark, database, str(root / "warehouse"))
    refused = csv_tables.load_csv_tables(spark, database, [f"file:{root}/{n}" for n in FILES], "/jobs/exports")
    yield database, str(root), refused
    catalog.drop_database(spark, database)


def test_layouts_types_and_refusals(spark, loaded):
    database, root, refused = loaded
    assert {os.path.basename(r["path"]): r["reason"] for r in refused.collect()} == {
        "twice.csv": "repeated_names",
        "wide.csv": "surplus_fields",
        "own id.csv": "reserved_names",
    }
    tanks = spark.table(f"{database}.tanks")
    rows = {(r["tank_no"], str(r["temp_c"]), r["note"]) for r in tanks.collect()}
    assert rows == {(1, "20.5", None), (2, "None", None), (3000000000, "7.0", 'hot, "very"'), (4, "nan", None)}
    profile = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in csv_tables.profile_tables(spark, database).collect()}
    assert profile["tanks", "tank_no"] == ("bigint", 4, 4, 4, 3000000007.0)
    assert profile["tanks", "note"] == ("string", 4, 1, 1, None)
    assert profile["huge", "n"] == ("double", 1, 1, 1, 1e45)
    assert profile["huge", "blank"] == ("string", 1, 0, 0, None)
    assert profile["huge", "spaced"][0] == "string"
    ledger = {os.path.basename(r["load_source"]): r["load_count"] for r in spark.table(f"{database}.load_ledger").collect()}
    assert ledger == {"a.csv": 2, "b.csv": 2, "head.csv": 0, "n.csv": 1}
