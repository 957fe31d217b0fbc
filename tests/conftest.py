import hypothesis
import pytest

from fitloom import workspace
from tests import handmade
from tests.support import data_dir, create_local_session

hypothesis.settings.register_profile(
    "repeatable", derandomize=True, deadline=None, database=None
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def tables():
    """Return a folder of realistic tables."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return a folder of small tables in which most rows are edge cases."""
    return handmade.write(
        tmp_path_factory.mktemp("odd"), handmade.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return handmade.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", params=["realistic", "odd"])
def larger_tables(request, tables, tmp_path_factory):
    """Return a folder of tables with over 1,000 examples and over 100 blocks."""
    if request.param == "realistic":
        return tables
    return handmade.write(
        tmp_path_factory.mktemp("many"), handmade.make_repeated_edge_case_rows()
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def settings(spark):
    """Yield a function that sets a Spark config for the duration of the test."""
    modified_keys = set()

    def set_conf(key, value):
        modified_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in modified_keys:
        spark.conf.unset(key)


@pytest.fixture
def scratch_folders(tmp_path, monkeypatch):
    """Return a function that lists the scratch folders created by this test."""
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: str(tmp_path))
    return lambda: set(tmp_path.glob("scratch-*"))
