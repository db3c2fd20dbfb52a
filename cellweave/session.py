"""Required and recommended Spark session configuration."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

ANSI_MODE = "spark.sql.ansi.enabled"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_ISOLATED_SESSION: ContextVar[SparkSession | None] = ContextVar(
    "own_session", default=None
)


def build_session(app_name: str) -> SparkSession:
    """Get or create a session for the CLI. Options passed to ``spark-submit`` take precedence."""
    return SparkSession.builder.appName(app_name).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def own_session(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Clone the session with overrides for ``bind_to_isolated_session``, in this thread only."""
    token = _ISOLATED_SESSION.set(
        SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    )
    try:
        for key, value in values.items():
            _ISOLATED_SESSION.get().conf.set(key, value)
        yield
    finally:
        _ISOLATED_SESSION.reset(token)


def bind_to_isolated_session(df: DataFrame) -> DataFrame:
    """Bind ``df`` to the enclosing ``own_session``, or return it unchanged if there is none."""
    session = _ISOLATED_SESSION.get()
    if session is None:
        return df
    dataset_class = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for streams started in this context, unless a state store provider is set."""
    return settings(
        spark,
        {
            STATE_STORE_PROVIDER_KEY: spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
            or ROCKSDB_PROVIDER
        },
    )


def enforce_overflow_checks(spark: SparkSession) -> None:
    """Enable ANSI mode so that 64-bit overflow fails the job instead of wrapping around.

    ANSI mode is Spark's default. It is re-enabled if the session has disabled it, because a product
    that silently overflowed is indistinguishable from a correct one.
    """
    if spark.conf.get(ANSI_MODE).lower() != "true":
        logger.warning("turning on %s so that integer overflow is reported", ANSI_MODE)
        spark.conf.set(ANSI_MODE, "true")
