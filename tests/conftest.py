"""Shared fixtures: the Spark session and the datasets that the queries are tested on."""

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from math import comb

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tastemesh.operators import neighbours, similarity, tiles
from tastemesh.settings import Limits
from tastemesh.sources.workspace import checkpoint
from tests.support import tables

GENERATED_DATASET = "built"
DEFAULT_DATASETS = f"sf0.001,{GENERATED_DATASET}"

# The tests run thousands of tiny jobs, so tune for low overhead rather than peak throughput.
TEST_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


def get_dataset_dir(name: str) -> str:
    """Return the path of a prebuilt dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=DEFAULT_DATASETS,
        help=f"folders under TEST_DATA_DIR to check the queries on; '{GENERATED_DATASET}' is the tests' own",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("tables", DEFAULT_DATASETS).split(",")
        metafunc.parametrize("data_dir", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=TEST_SPARK_CONF)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        # Some tests repeatedly lose all shuffle files, which forces many stage retries.
        .config("spark.stage.maxConsecutiveAttempts", "1000")
        # Use a zone far from UTC to verify that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def built_dir(spark, tmp_path_factory):
    """Write a small edge-case dataset and return its directory."""
    return tables.write_data_dir(
        tmp_path_factory.mktemp(GENERATED_DATASET), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path of a dataset large enough to evaluate approximations and trained models."""
    return get_dataset_dir("sf0.01")


@pytest.fixture
def data_dir(request):
    if request.param == GENERATED_DATASET:
        return request.getfixturevalue("built_dir")
    return get_dataset_dir(request.param)


@pytest.fixture(scope="module")
def finished():
    return defaultdict(dict)


@pytest.fixture
def result(spark, request, finished):
    """Return a function that computes and caches a query's result.

    Small jobs spend most of their time waiting, so a test's queries run concurrently.
    """

    def get_result(query, dataset_dir):
        futures = finished[request.function, dataset_dir]
        if query not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(6) as pool:
                for case_query in {case.callspec.params["query"] for case in cases}:
                    futures[case_query] = pool.submit(
                        run_query, case_query, dataset_dir
                    )
        return futures[query].result()

    def run_query(query, dataset_dir):
        return checkpoint(query(spark, dataset_dir))

    return get_result


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_options
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure):
    """Lower the limits so that small tables exercise the code paths for large and skewed data."""
    limits = Limits(
        history_ratings=21,
        short_history=15,
        block_users=4,
        tile_partners=9,
        tile_rows=200,
        tile_vectors=16,
        broadcast_keys=1,
    )
    configure(
        {f"spark.tastemesh.{name}": value for name, value in asdict(limits).items()}
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record per-tile rating counts for each ``map_tiles`` input, plus partner and pair totals."""
    sizes = {}

    def map_tiles_spy(kernel, schema, **inputs):
        row_counts = {}
        for name, df in inputs.items():
            if "movie_ids" in df.columns:
                tile_stats = df.groupBy(*tiles.TILE_KEY).agg(
                    F.count("*"), F.sum(F.size("movie_ids"))
                )
                tile_stats = tile_stats.collect()
                sizes[name] = [row[3] for row in tile_stats]
                row_counts[name] = {row[:2]: row[2] for row in tile_stats}
        if "partners" in inputs:
            member_counts = row_counts["members"]
            partner_counts = row_counts["partners"]
            sizes["shipped"] = sum(partner_counts.values())
            sizes["pairs"] = sum(
                member_counts[tile] * n for tile, n in partner_counts.items()
            )
            sizes["pairs within"] = sum(
                comb(n, 2) for (_, part), n in member_counts.items() if not part
            )
        return tiles.map_tiles(kernel, schema, **inputs)

    for module in (similarity, neighbours):
        monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    return sizes
