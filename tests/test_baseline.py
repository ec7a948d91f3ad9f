"""Tests for the shuffle behaviour of the majority-class baseline, using synthetic data."""

from pyspark.sql import functions as F

from tablewood.operators import baseline


def test_group_keys_do_not_collide_and_folds_share_one_shuffle(spark, capsys):
    pairs = [
        ("a", "bc"),
        ("ab", "c"),
        (None, "-"),
        ("-", None),
        ("", None),
        ("1:a", ""),
    ]
    rows = [
        (*pair, str(label), fold)
        for label, pair in enumerate(pairs)
        for fold in range(3)
    ]
    df = spark.createDataFrame(rows, "x string, y string, kind string, part int")
    counts = baseline.count_rows_by_fold(df, ["x", "y"], "kind", F.col("part"), 3)

    confusion_df = baseline.cross_validate(
        counts, [baseline.BaselineRule(("x", "y"), nulls_match=True)], 3
    )

    confusion_df.explain()
    plan = capsys.readouterr().out.splitlines()
    group_exchanges = [line for line in plan if "Exchange" in line and "group#" in line]
    assert group_exchanges and not any("fold#" in line for line in group_exchanges)
    assert [row.label == row.prediction for row in confusion_df.collect()] == [
        True
    ] * 18
