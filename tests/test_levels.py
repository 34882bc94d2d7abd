"""Codes of ordered values, over many small ranges (made-up rows)."""

import random

from support import plan_lines

from shelfwatch.operators.levels import encode, rank_rows, save_levels


def test_codes_follow_the_order_of_values(spark, tmp_path):
    r = random.Random(2)
    words = ["", " ", "a", "A", "é", "e\u0301", "北京", "😀", "\uffff", None]
    rows = [(i, r.choice([None, -5, 0, 7, 2**40, r.randrange(100)]), r.choice(words)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, n long, t string").repartition(7)
    levels = save_levels(df, ["n", "t"], str(tmp_path))
    numbers, texts = (sorted({row[k] for row in rows} - {None}) for k in (1, 2))
    assert {tuple(x) for x in levels.select("column", "number", "text", "code").collect()} == {
        *(("n", v, None, i) for i, v in enumerate(numbers, 1)), *(("t", None, v, i) for i, v in enumerate(texts, 1))}
    code = lambda values, v: None if v is None else values.index(v) + 1
    assert sorted(map(tuple, encode(df, levels, ["n", "t"]).collect())) == [(i, code(numbers, n), code(texts, t)) for i, n, t in rows]
    assert (tmp_path / "levels" / "column=n").is_dir()


def test_ranks_across_ranges(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps the ranges apart
    try:
        ranked = rank_rows(spark.range(1000).selectExpr("(id * 7919) % 1000 AS v"), ["v"], str(tmp_path))
        assert all(row["rank"] == row["v"] + 1 for row in ranked.collect()) and ranked.count() == 1000
        assert len(list(tmp_path.glob("*.parquet"))) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_only_large_dictionaries_shuffle_the_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfwatch.operators.levels.BROADCAST_LEVELS", 3)
    df = spark.createDataFrame([(i, i % 3, i, f"t{i}") for i in range(9)], "id int, few long, many long, t string")
    levels = save_levels(df, ["many", "few", "t"], str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        coded = encode(df, levels, ["many", "few", "t"])
        joins = [line for line in plan_lines(coded) if "Join [" in line]
        assert [("Broadcast" in j, j.split("Join [")[1].split("#")[0]) for j in joins] == [(False, "many"), (False, "t"), (True, "few")]
        assert coded.columns == ["id", "many_code", "few_code", "t_code"]
        assert sorted(map(tuple, coded.collect())) == [(i, i + 1, i % 3 + 1, i + 1) for i in range(9)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
