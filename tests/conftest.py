from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from rollbook.session import build_session
from rollbook.sources import files
from tests.messy import generate_messy_census
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    get_physical_plan,
    sample_folder,
    write_census,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rollbook tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC time zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def like_a_cluster(configured):
    with configured(CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture
def written_plans(monkeypatch, configured):
    """Yield a list that captures the full physical plan of every DataFrame written."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    with configured({"spark.sql.maxMetadataStringLength": "10000"}):
        yield plans


@pytest.fixture
def stop_at_commit():
    """Return a context manager that fails the n-th table commit after its data has been written."""

    @contextmanager
    def inject_commit_failure(commit_number):
        original_touch = files.touch
        call_counter = count(1)

        def touch_or_fail(spark, path):
            if next(call_counter) == commit_number:
                raise RuntimeError("stopped")
            original_touch(spark, path)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped"
        ):
            patch.setattr(files, "touch", touch_or_fail)
            yield

    return inject_commit_failure


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_census(tmp_path_factory.mktemp("messy"), **generate_messy_census())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_census(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy"])
def data_dir(request):
    """Parametrize over the sample census and the synthetic messy census, which runs with cluster-like settings."""
    if request.param == "messy":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")
