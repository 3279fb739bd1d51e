"""Settings that the package applies to a session it is given."""
from bazaar.session import apply_settings

LIMIT = "spark.sql.autoBroadcastJoinThreshold"


def test_only_sparks_own_broadcast_limit_is_lowered(spark):
    before = spark.conf.get(LIMIT)
    try:
        spark.conf.unset(LIMIT)
        apply_settings(spark)
        assert spark.conf.get(LIMIT) == "100k"
        spark.conf.set(LIMIT, "256k")
        apply_settings(spark)
        assert spark.conf.get(LIMIT) == "256k"
    finally:
        spark.conf.set(LIMIT, before)
