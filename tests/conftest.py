import pytest

from shelfprice.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.shop_tables import make_shop_tables
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **make_shop_tables())


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths by disabling partition coalescing and small-group handling."""
    monkeypatch.setattr("shelfprice.operators.quantiles.SMALL_GROUP_ROWS", 0)
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def nothing_fits_broadcast(spark, monkeypatch):
    """Force every lookup to use the large-table join strategy, with both hot and cold keys."""
    monkeypatch.setattr("shelfprice.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("shelfprice.operators.joins.HOT_KEYS", 3)
    monkeypatch.setattr("shelfprice.operators.keywords.IN_ROW_KEYWORDS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
