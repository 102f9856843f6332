import os
from pathlib import Path

import pytest

from quaymart.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.building import day, order, write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC that observes DST to expose timezone-dependent behavior.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample archives sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample archives",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory) -> str:
    """Write extracts for days 1 and 5. Order 2 references a late-arriving product that first appears on day 5."""
    extract_dates = first_date, second_date = day(1), day(5)
    return write_archive(
        tmp_path_factory.mktemp("shop"),
        src_product=[
            (1, "hoe", "Garden", "A", first_date),
            (1, "hoe", "Garden", "B", second_date),
            (2, "rake", None, None, second_date),
        ],
        src_company=[
            (1, "Firm", "Y", "firm", "Aland", "Port", extract_date)
            for extract_date in extract_dates
        ],
        src_customer=[
            {
                "do_id": 1,
                "login_name": "ada",
                "country": "Borea",
                "extract_date": first_date,
            }
        ],
        src_price=[(1, 1, 1, 5.0, "Y", first_date), (1, 1, 1, 6.0, "Y", second_date)],
        src_orders=[
            *(
                order(number, extract_date, prod_id=number, last_update_dt=first_date)
                for number in (1, 2)
                for extract_date in extract_dates
            ),
            order(3, second_date),
        ],
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, then restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def plans_run(spark):
    """Return a function that lists the final physical plan of each query the test has run so far."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    def get_executed_plans() -> list[str]:
        executions = map(
            status_store.execution,
            range(first_execution_id, get_latest_execution_id() + 1),
        )
        return [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]

    first_execution_id = get_latest_execution_id() + 1
    return get_executed_plans
