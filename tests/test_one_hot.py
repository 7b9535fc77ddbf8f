"""One-hot flags are made where the records are."""

from cohortlens.operators.features import encode_one_hot_long


def test_one_hot_records_are_not_moved_by_column(spark, capsys):
    forms = spark.createDataFrame([(i, "ab"[i % 2], None if i % 3 else "x") for i in range(12)], "id int, u string, v string")
    flags = encode_one_hot_long(forms, ["id"], ["u", "v"])
    assert flags.count() == 36 and flags.where("flag = 1").count() == 16
    capsys.readouterr()
    flags.explain()
    assert "hashpartitioning(column_name" not in capsys.readouterr().out
