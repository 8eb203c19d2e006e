"""Session helpers: the shared folder and the streaming state store."""

from __future__ import annotations

from newsrate.session import new_folder, shared_dir, use_disk_state

KEY = "spark.sql.streaming.stateStore.providerClass"


def test_state_store_switches_only_from_the_default(spark):
    previous = spark.conf.get(KEY, None)
    try:
        spark.conf.unset(KEY)
        use_disk_state(spark)
        assert spark.conf.get(KEY).endswith("RocksDBStateStoreProvider")
        spark.conf.set(KEY, "com.example.CustomProvider")
        use_disk_state(spark)
        assert spark.conf.get(KEY) == "com.example.CustomProvider"
    finally:
        if previous is None:
            spark.conf.unset(KEY)
        else:
            spark.conf.set(KEY, previous)


def test_new_folders_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = new_folder(spark, "run"), new_folder(spark, "run")
    assert first.startswith(base + "/run-") and second.startswith(base + "/run-") and first != second
