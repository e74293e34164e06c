from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from staycourse.modelling.registry import ModelVersion
from staycourse.modelling.splits import with_folds
from staycourse.queries import common
from staycourse.runtime import build_session, materialize
from tests.odd_rows import write_with_edge_case_rows
from tests.support import SALTS, get_data_dir


@pytest.fixture(scope="session", autouse=True)
def made_up_salts() -> Iterator[None]:
    """Set dummy salts so real ones in the environment are never used on test data and cannot change expected pseudonyms."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        for env_var, salt in SALTS.items():
            monkeypatch.setenv(env_var, salt)
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sliced_spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with partition coalescing and automatic broadcast joins disabled, to mimic large-table plans."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_case_rows(data_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def frame(spark: SparkSession, odd_dir: str) -> DataFrame:
    return materialize(common.frame(spark, odd_dir))


@pytest.fixture(scope="session")
def split(frame: DataFrame) -> DataFrame:
    return with_folds(frame)


@pytest.fixture(scope="session")
def deployed(spark: SparkSession, data_dir: str) -> ModelVersion:
    return common.load_deployed_model(spark, data_dir)
