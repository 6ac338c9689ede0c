from shoplake.streaming.runner import state_settings

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_state_settings_respect_session_config_and_revert_on_exit(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "3")
    with state_settings(session, {STATE_STORE_PROVIDER_KEY: "wanted"}):
        assert (
            session.conf.get(STATE_STORE_PROVIDER_KEY),
            session.conf.get(SHUFFLE_PARTITIONS_KEY),
        ) == ("wanted", "3")
    assert (
        session.conf.get(STATE_STORE_PROVIDER_KEY, None),
        session.conf.get(SHUFFLE_PARTITIONS_KEY),
    ) == (None, "3")
