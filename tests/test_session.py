"""Scale settings derive partition counts from the input size."""

from parcela.session import MiB, apply_settings, scale_settings


def test_partitions_follow_input_size():
    small = scale_settings(10 * MiB)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scale_settings(100 * 1024 ** 4)  # 100 TiB
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * MiB)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_settings_apply_to_a_session(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    settings = scale_settings(10 * MiB)
    settings["spark.sql.shuffle.partitions"] = before
    apply_settings(spark, settings)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
