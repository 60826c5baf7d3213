import pytest
from pyspark.sql import SparkSession

from tonewatch import schemas
from tonewatch.scoring.lexicon import LexiconScorer

LEXICON_WEIGHTS = {
    "love": 3,
    "great": 2,
    "good": 2,
    "fine": 1,
    "slow": -1,
    "bad": -2,
    "awful": -3,
}

# Tests run many tiny queries, for which the optimizing JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose UTC assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lexicon_table(spark):
    return spark.createDataFrame(list(LEXICON_WEIGHTS.items()), schemas.LEXICON)


@pytest.fixture(scope="session")
def lexicon(lexicon_table):
    return LexiconScorer(lexicon_table)


@pytest.fixture(scope="session")
def stop_words(spark):
    return spark.createDataFrame([("the",), ("a",), ("is",)], schemas.STOP_WORD)
