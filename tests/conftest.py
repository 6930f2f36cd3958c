import os

import pytest
from pyspark import TaskContext

from tests import odd_tables
from tillhouse.session import build_session
from tillhouse.workspace import unique_name


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries a failed task once.

    The session time zone has daylight saving time and a half-hour offset, to expose timezone-dependent code.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillhouse-tests",
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            # Hundreds of small queries share generated code, and recompiling it costs more than running them.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # The queries are also too short-lived to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small synthetic tables in which nearly every row is an edge case."""
    output_dir = tmp_path_factory.mktemp("odd_tables")
    odd_tables.write(output_dir, seed=7)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Provide a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stages_of(spark):
    """Provide a function that runs a callable and returns the task count of each Spark stage it executed."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_tasks_per_stage(job):
        job_group = unique_name("stages")
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            job()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return [
            info.numTasks
            for info in map(tracker.getStageInfo, sorted(stage_ids))
            if info and info.numCompletedTasks
        ]

    return count_tasks_per_stage


@pytest.fixture
def unreliable(configure):
    """Provide a DataFrame wrapper that makes each task's first attempt fail on its fourth Arrow batch."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    return lambda df: df.mapInArrow(fail_first_attempt, df.schema)
