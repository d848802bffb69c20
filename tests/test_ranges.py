"""Tables kept in ranges of ids: what a change writes, and what it leaves alone."""

from __future__ import annotations

from pathlib import Path

import pytest

from agora.plans.saves import save_batch
from agora.plans.ingest import load_questions
from agora.sources.forum import read_table
from agora.sources.ranges import save_rows, stored_width, write_ranges
from agora import schema as S


def files(folder: str, table: str) -> dict[str, set[str]]:
    """Names of the data files in each range; Spark never gives a new file the name of an old one."""
    found: dict[str, set[str]] = {}
    for file in Path(folder, f"{table}.parquet").rglob("*.parquet"):
        found.setdefault(file.parent.name, set()).add(file.name)
    return found


def users(spark, rows):
    return spark.createDataFrame(rows, S.USERS)


def content(spark, folder):
    return sorted(map(tuple, read_table(spark, folder, "users").collect()))


def test_a_saved_row_leaves_other_ranges_as_they_were(spark, tmp_path):
    folder, rows = str(tmp_path), [(i, f"f{i}", "l") for i in range(1, 60)]
    write_ranges(users(spark, rows), folder, "users", width=10)
    before = files(folder, "users")
    assert len(before) == 6 and stored_width(spark, folder, "users") == 10
    save_rows(users(spark, [(25, "changed", "l")]), folder, "users", folder)
    after = files(folder, "users")
    assert {name for name in before if before[name] != after[name]} == {"ids_by_10=2"}
    rows[24] = (25, "changed", "l")
    assert content(spark, folder) == rows
    save_rows(users(spark, [(60, "new", "l"), (75, "new", "l")]), folder, "users", folder, new=True)
    assert all(names <= files(folder, "users")[place] for place, names in after.items())
    assert content(spark, folder) == [*rows, (60, "new", "l"), (75, "new", "l")]
    # Saving the same rows again, as after a failure, changes nothing.
    save_rows(users(spark, [(60, "new", "l"), (25, "changed", "l")]), folder, "users", folder)
    assert content(spark, folder) == [*rows, (60, "new", "l"), (75, "new", "l")]


def test_a_table_of_one_file_is_copied_into_ranges(spark, tmp_path):
    folder, out = str(tmp_path / "a"), str(tmp_path / "b")
    users(spark, [(1, "a", "l"), (2, "b", "l"), (None, "c", "l")]).write.parquet(f"{folder}/users.parquet")
    before = files(folder, "users")
    save_rows(users(spark, [(2, "new", "l")]), folder, "users", out)
    assert files(folder, "users") == before and stored_width(spark, folder, "users") is None
    assert read_table(spark, out, "users").where("id = 2").first().fname == "new" and read_table(spark, out, "users").count() == 3
    with pytest.raises(Exception, match="already exists"):
        save_rows(users(spark, [(2, "new", "l")]), folder, "users", folder)


def test_jobs_change_their_own_copy_in_place(spark, tmp_path):
    """A first save makes a copy of the questions; a second one and a load then work on that copy."""
    source, copy = str(tmp_path / "source"), str(tmp_path / "copy")
    tables = {
        "users": [(1, "Ada", "L")], "questions": [(i, f"t{i}", "b", 1) for i in range(1, 9)],
        "question_follows": [], "replies": [], "question_likes": [],
        "question_saves": [(1, 3, "better", "b", 1, None)], "question_loads": [(1, "loaded", "b", "Ada"), (2, None, "b", "Ada")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.ALL_SCHEMAS[name]).write.parquet(f"{source}/{name}.parquet")
        if name not in ("questions", "question_saves"):
            spark.createDataFrame(rows, S.ALL_SCHEMAS[name]).write.parquet(f"{copy}/{name}.parquet")
    save_batch(spark, source, out_dir=copy)
    spark.createDataFrame([(2, 4, "again", "b", 1, None)], S.QUESTION_SAVES).write.parquet(f"{copy}/question_saves.parquet")
    save_batch(spark, copy, out_dir=copy)
    assert [r.id for r in load_questions(spark, copy, out_dir=copy).orderBy("load_seq").collect()] == [9, None]
    titles = {r.id: r.title for r in read_table(spark, copy, "questions").collect()}
    assert titles == {**{i: f"t{i}" for i in range(1, 9)}, 3: "better", 4: "again", 9: "loaded"}
