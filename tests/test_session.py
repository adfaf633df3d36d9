"""Session helpers: the shared job folder and the settings jobs pin."""

from __future__ import annotations

from orderlake.session import CHECKPOINT_CONF, MIN_PARTITION_CONF, run_folder, shared_root, use_order_settings


def test_shared_root_uses_the_configured_folder(spark):
    root = spark.conf.get(CHECKPOINT_CONF)
    assert shared_root(spark) == root
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_order_settings_keep_a_user_floor(spark):
    before = spark.conf.get(MIN_PARTITION_CONF)
    try:
        spark.conf.set(MIN_PARTITION_CONF, "2MB")
        use_order_settings(spark)
        assert spark.conf.get(MIN_PARTITION_CONF) == "2MB"
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        spark.conf.set(MIN_PARTITION_CONF, "1MB")
        use_order_settings(spark)
        assert spark.conf.get(MIN_PARTITION_CONF) == "64KB"
    finally:
        spark.conf.set(MIN_PARTITION_CONF, before)
