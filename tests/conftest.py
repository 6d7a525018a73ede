import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from tidemark.session import configure
from tidemark.sources.feeds import Feeds


def data_dir(scale: str) -> str:
    """Folder of one scale of the landing tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = str(tmp_path_factory.mktemp("checkpoint"))
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tidemark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


RAW_CUSTOMERS = ("customer_id string, first_name string, last_name string, email string, country string, "
                 "signup_date string, updated_at string, _source_file string, _ingested_at timestamp_ntz")
RAW_PRODUCTS = ("product_id string, product_name string, category string, unit_price string, updated_at string, "
                "_source_file string, _ingested_at timestamp_ntz")
RAW_ORDERS = ("order_id string, customer_id string, order_ts string, payload string, store_code string, "
              "_source_file string, _ingested_at timestamp_ntz")
RUNS = "run_id long, batch_id string, started_at timestamp_ntz, mode string, attempt int, outcome string"


def make_feeds(spark, customers=(), products=(), orders=(), runs=()) -> Feeds:
    """Feeds from tuples in landing layout (all values text, as received)."""
    return Feeds(
        customers=spark.createDataFrame(list(customers), RAW_CUSTOMERS),
        products=spark.createDataFrame(list(products), RAW_PRODUCTS),
        orders=spark.createDataFrame(list(orders), RAW_ORDERS),
        runs=spark.createDataFrame(list(runs), RUNS),
    )


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
