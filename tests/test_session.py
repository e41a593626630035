"""Scale defaults fill gaps and never override launch settings."""

from __future__ import annotations

from adpulse.session import SCALE_DEFAULTS, apply_scale_defaults
from adpulse.sources.topics import Broker, sasl_options


def test_defaults_keep_launch_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SCALE_DEFAULTS}
    try:
        applied = apply_scale_defaults(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m"})
        assert "spark.sql.adaptive.enabled" not in applied  # set when the session was launched
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_kafka_options_come_from_the_caller():
    # Made-up broker address and account for the test.
    broker = Broker(bootstrap_servers="broker.example:9093", options=sasl_options("user", "secret"), max_per_trigger=5)
    opts = broker.kafka_options()
    assert opts["kafka.bootstrap.servers"] == "broker.example:9093"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert 'username="user"' in opts["kafka.sasl.jaas.config"]


def test_state_partitions_follow_the_setting_or_argument(spark):
    from adpulse.sources.sinks import SHUFFLE_PARTITIONS, stream_partitions

    before = spark.conf.get(SHUFFLE_PARTITIONS)
    try:
        spark.conf.set(SHUFFLE_PARTITIONS, "3")
        with stream_partitions(spark):
            assert spark.conf.get(SHUFFLE_PARTITIONS) == "3"
        with stream_partitions(spark, 5):
            assert spark.conf.get(SHUFFLE_PARTITIONS) == "5"
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "3"
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def test_kafka_subscription_reaches_the_connector(spark):
    # Made-up broker address; no Kafka connector is installed here, so the
    # stream is planned up to the point where Spark looks the source up.
    import pytest
    from pyspark.errors import AnalysisException

    from adpulse.sources.topics import stream_topic

    with pytest.raises(AnalysisException, match="(?i)kafka"):
        stream_topic(spark, Broker(bootstrap_servers="broker.example:9093", max_per_trigger=10), "clicks")
