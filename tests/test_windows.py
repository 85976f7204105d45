"""The blocked running sum against a brute-force prefix sum, with a hot key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.operators.windows import block_of, blocked_row_number, blocked_running


def _rows():
    # made-up rows for the test: one hot key with most rows, small keys,
    # NULL keys, repeated sort values within a block, and negative values
    rng = random.Random(11)
    rows, seq = [], 0
    for key, n in (("hot", 3000), ("a", 5), ("b", 1), (None, 7)):
        for _ in range(n):
            seq += 1
            rows.append((key, rng.randint(0, 40), seq, rng.choice([-2, 0, 1, 3])))
    rng.shuffle(rows)
    return rows


def test_running_sum_matches_brute_force(spark):
    df = spark.createDataFrame(_rows(), "k string, day int, seq long, v int").repartition(7)
    out = blocked_running(df, ["k"], [F.col("day"), F.col("seq")],
                          {"_bd": F.col("day"), "_bs": block_of("seq", 16)},
                          {"total": F.col("v").cast("bigint")}, count_name="pos")
    got = {(r.k, r.seq): (r.total, r.pos) for r in out.collect()}
    want = {}
    for key in {r[0] for r in _rows()}:
        mine = sorted((r for r in _rows() if r[0] == key), key=lambda r: (r[1], r[2]))
        total = 0
        for i, r in enumerate(mine, 1):
            total += r[3]
            want[(key, r[2])] = (total, i)
    assert got == want


def test_excluding_current_row(spark):
    df = spark.createDataFrame(_rows(), "k string, day int, seq long, v int")
    inc = blocked_running(df, ["k"], [F.col("day"), F.col("seq")], {"_bd": F.col("day")},
                          {"t": F.col("v").cast("bigint")})
    exc = blocked_running(df, ["k"], [F.col("day"), F.col("seq")], {"_bd": F.col("day")},
                          {"t": F.col("v").cast("bigint")}, include_current=False)
    a = {(r.k, r.seq): r.t - r.v for r in inc.collect()}
    b = {(r.k, r.seq): r.t for r in exc.collect()}
    assert a == b


def test_global_row_number_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, day int, seq long, v int")
    out = blocked_row_number(df, [], [F.col("day"), F.col("seq")],
                             {"_bd": F.col("day")}, "n")
    plain = df.withColumn("m", F.row_number().over(Window.orderBy("day", "seq")))
    j = out.join(plain, "seq")
    assert j.count() == df.count()
    assert j.filter(F.col("n") != F.col("m")).count() == 0


def test_rows_move_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame(_rows(), "k string, day int, seq long, v int")
        out = blocked_running(df, ["k"], [F.col("day"), F.col("seq")], {"_bd": F.col("day")}, {"t": F.col("v").cast("bigint")})
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # the rows themselves once; the block totals for their sum, their window and the join
    assert plan.count("Exchange hashpartitioning") == 4
