"""Rule checks on small forums made up for the tests."""

from __future__ import annotations

from agora import schema as S
from agora.operators.integrity import foreign_key_violations
from agora.sources.forum import Forum


def test_rows_of_one_parent_are_not_gathered_to_check_references(spark, capsys):
    rows = {
        "users": [(1, "Ann", "A")],
        "questions": [(1, "t", "b", 1), (2, "t", "b", 9)],
        "question_follows": [(1, 1, 1), (2, None, 7)],
        "replies": [(1, 1, None, 1, "b"), (2, 1, 5, 1, "b")],
        "question_likes": [(i, 1, 1) for i in range(50)] + [(50, 8, 1), (50, 8, 1)],
    }
    columns = {
        "question_follows": ["id", "user_id", "question_id"],
        "replies": ["id", "question_id", "reference_id", "user_id", "body"],
        "question_likes": ["id", "user_id", "question_id"],
    }
    tables = {}
    for name, values in rows.items():
        schema = S.FORUM_SCHEMAS[name]
        order = columns.get(name, schema.names)
        tables[name] = spark.createDataFrame([tuple(dict(zip(order, v))[c] for c in schema.names) for v in values], schema)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if the tables were large
    try:
        found = foreign_key_violations(Forum(**tables), include_reply_parents=True)
        found.explain()
        got = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert got == [
        ("question_follows", "question_id", 2, 7),
        ("question_likes", "user_id", 50, 8),
        ("questions", "user_id", 2, 9),
        ("replies", "reference_id", 2, 5),
    ]
