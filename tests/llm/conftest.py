import pytest


@pytest.fixture
def settings(spark):
    """Yield a function that sets Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
