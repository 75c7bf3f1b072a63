import os

import pytest
from pyspark.sql import SparkSession

from moodring.operators.lexicon import Lexicon
from moodring.session import build_session
from tests.awkward_tables import build_edge_case_tables
from tests.building import NON_UTC_TIME_ZONE, WORD_LISTS, make_df, write_tables


@pytest.fixture(scope="session")
def session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler; its overhead outweighs the benefit on small tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    spark_session = build_session(settings)
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture
def spark(session) -> SparkSession:
    session.conf.set("spark.sql.session.timeZone", NON_UTC_TIME_ZONE)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(session, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(session, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def lexicon(session) -> Lexicon:
    return Lexicon(make_df(session, "word_lists", WORD_LISTS))
