from types import SimpleNamespace

import pytest

from tidebook import session


def session_without_shared_folder(master: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_SETTING)
    assert session.materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in file
        for file in session.materialize_as_table(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_does_not_fall_back_to_temp_dir(master):
    with pytest.raises(ValueError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(session_without_shared_folder(master))


def test_local_defaults_preserve_user_config(spark):
    user_session = spark.newSession()
    user_session.conf.set("spark.sql.shuffle.partitions", "3")
    user_session.conf.set("spark.sql.files.openCostInBytes", "1m")
    session.apply_local_defaults(user_session)
    assert user_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert user_session.conf.get("spark.sql.files.openCostInBytes") == "1m"
