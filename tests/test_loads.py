"""Load jobs against a plain loader that takes one row after the other, as report and as written tables."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from agora import schema as S
from agora.functions.ordering import number_rows
from agora.operators import ingest
from agora.plans.ingest import load_forum_batches, load_replies, seed_forum_from_scratch
from agora.sources.forum import read_table
from tests.conftest import sf_dir


class PlainForum:
    """Forum tables as lists of rows, with the lookups that loading needs."""

    def __init__(self, folder: str, empty: bool):
        self.rows = {t: [] if empty else _rows(folder, t) for t in S.FORUM_TABLES}
        self.largest = {t: max((r["id"] for r in rows if r["id"] is not None), default=0) for t, rows in self.rows.items()}
        self.users, self.questions = {}, {}
        for lookup, table, name in ((self.users, "users", "fname"), (self.questions, "questions", "title")):
            for row in self.rows[table]:
                if row["id"] is not None:
                    lookup[row[name]] = min(row["id"], lookup.get(row[name], row["id"]))
        self.replies = {r["id"] for r in self.rows["replies"]}

    def add(self, table: str, row: dict) -> int:
        self.largest[table] += 1
        row["id"] = self.largest[table]
        self.rows[table].append({name: row[name] for name in S.FORUM_SCHEMAS[table].names})
        if table == "users":
            self.users.setdefault(row["fname"], row["id"])
        elif table == "questions":
            self.questions.setdefault(row["title"], row["id"])
        elif table == "replies":
            self.replies.add(row["id"])
        return row["id"]

    def load(self, source: str, row: dict, required: list[str], checks: tuple[str, ...]) -> tuple[int | None, str | None]:
        """New id or reason of one load row."""
        author = row.get("fname", row.get("author_fname"))
        if source != "user_loads":
            row["user_id"] = self.users.get(author) if author is not None else None
        if source not in ("user_loads", "question_loads"):
            title = row.get("title", row.get("question_title"))
            row["question_id"] = self.questions.get(title) if title is not None else None
        if any(row[name] is None for name in required):
            return None, "null_value"
        for name in checks:
            if name + "_id" in row and row[name + "_id"] is None:
                return None, f"unknown_{name}"
        if row.get("reference_id") is not None and row["reference_id"] not in self.replies:
            return None, "unknown_parent"
        return self.add(S.LOADED_TABLES[source], row), None


def _rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _written(spark, out: str, table: str) -> Counter:
    return Counter(tuple(r) for r in read_table(spark, out, table).collect())


def _plain(rows: list[dict], table: str) -> Counter:
    return Counter(tuple(r[name] for name in S.FORUM_SCHEMAS[table].names) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, empty", [(load_forum_batches, False), (seed_forum_from_scratch, True)])
def test_all_batches(spark, tmp_path, scale, job, empty):
    folder, out = sf_dir(scale), str(tmp_path / "out")
    forum, expected = PlainForum(folder, empty), set()
    for source, schema in S.LOAD_SCHEMAS.items():
        required = [name for name in schema.names if name != "reference_id"]
        for row in sorted(_rows(folder, source), key=lambda r: r["load_seq"]):
            expected.add((source, row["load_seq"], *forum.load(source, row, required, ("user", "question"))))
    report = [tuple(r) for r in job(spark, folder, out_dir=out).collect()]
    assert len(report) == len(expected) and set(report) == expected
    for table in S.FORUM_TABLES:
        assert _written(spark, out, table) == _plain(forum.rows[table], table)
    assert spark.read.parquet(f"{out}/rejected_loads.parquet").count() == sum(r[2] is None for r in report)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replies_alone(spark, tmp_path, scale):
    folder, out = sf_dir(scale), str(tmp_path / "out")
    forum, expected = PlainForum(folder, empty=False), {}
    for row in sorted(_rows(folder, "reply_loads"), key=lambda r: r["load_seq"]):
        expected[row["load_seq"]] = forum.load("reply_loads", row, ["body"], ("question", "user"))
    report = load_replies(spark, folder, out_dir=out).collect()
    assert {r.load_seq: (r.id, r.reason) for r in report} == expected and len(report) == len(expected)
    assert _written(spark, out, "replies") == _plain(forum.rows["replies"], "replies")


def _reply_loads(parents: list[int | None]) -> list[tuple]:
    return [(i, "t", parent, "Ada", "b") for i, parent in enumerate(parents, 1)]


@pytest.mark.parametrize("seed", range(4))
def test_replies_to_replies_of_the_same_batch(spark, monkeypatch, seed):
    """Against a plain loop over rows; the first batch is one chain of 500 replies."""
    pick, top = random.Random(seed), 10
    parents = [top + i if i else None for i in range(500)] if not seed else [
        pick.choice([None, 3, 4, top + pick.randrange(12), top + max(0, i - pick.randrange(4))]) for i in range(60)
    ]
    ids, expected = {3, top}, {}
    for i, parent in enumerate(parents, 1):
        expected[i] = max(ids) + 1 if parent is None or parent in ids else None
        ids |= {expected[i]} - {None}
    rounds = []
    monkeypatch.setattr(ingest, "number_rows", lambda *args, **kw: rounds.append(1) or number_rows(*args, **kw))
    forum = {
        "users": [(1, "Ada", "L")], "questions": [(1, "t", "b", 1)],
        "replies": [(3, 1, None, 1, "b"), (top, 1, None, 1, "b")], "reply_loads": _reply_loads(parents),
    }
    tables = [spark.createDataFrame(rows, S.ALL_SCHEMAS[name]) for name, rows in forum.items()]
    report = ingest.load_replies(*tables).report.collect()
    assert {r.load_seq: r.new_id for r in report} == expected
    assert {r.load_seq for r in report if r.reason == "unknown_parent"} == {i for i, new in expected.items() if new is None}
    assert seed or len(rounds) == 1
