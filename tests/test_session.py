"""The recommended settings name real Spark configuration keys."""

from tessera.session import CLUSTER_CONF, RECOMMENDED_CONF


def test_sql_settings_are_known_keys(spark):
    known = {row[0] for row in spark.sql("SET -v").collect()}
    for key in {**RECOMMENDED_CONF, **CLUSTER_CONF}:
        if key.startswith("spark.sql."):
            assert key in known, key
