"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from pagesieve.session import apply_job_settings
from pagesieve.sources.filesystem import ManagedFolder

MAX_BROADCAST_BYTES = 32 << 20
# Enough for the paths of more than a million archives.
MAX_FILE_LIST_BYTES = 256 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = f"file:{tempfile.gettempdir()}/pagesieve-{uuid.uuid4().hex}"
        folder = ManagedFolder(spark, folder).qualified
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that lasts until the enclosing :func:`scope` or application ends."""
    folder = ManagedFolder(
        spark, f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(folder.remove)
    return folder.qualified


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch folders and checkpoints created inside the block."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def save(frame: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table so that later steps read only what they need."""
    spark = frame.sparkSession
    folder = create_temp_folder(spark, prefix)
    # The table makes upstream shuffle files redundant, so delete them without waiting for GC.
    with apply_job_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        writer = frame.write.mode("append").option("parquet.enable.dictionary", "false")
        writer.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(folder)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    get_checkpoint_folder(frame.sparkSession)
    with apply_job_settings(frame.sparkSession):
        checkpointed = frame.checkpoint()
    if cleanup_stack := _scope.get():
        rdd_id = checkpointed._jdf.queryExecution().logical().rdd().id()
        if (cleaner := frame.sparkSession._jsc.sc().cleaner()).isDefined():
            cleanup_stack.callback(cleaner.get().doCleanCheckpoint, rdd_id)
    return checkpointed


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its exact row count and its size in bytes."""

    frame: DataFrame
    rows: int
    size: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_BYTES

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame as the right side of a join, with a broadcast hint if it is small."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    @property
    def file_lookup(self) -> DataFrame:
        """Like :attr:`lookup` with a higher broadcast threshold, to avoid shuffling whole files."""
        return (
            F.broadcast(self.frame) if self.size <= MAX_FILE_LIST_BYTES else self.frame
        )

    def select(self, *columns: str) -> "Measured":
        """Select columns as ``name`` or ``name AS new_name``. ``size`` remains an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*columns))


def checkpoint_with_metrics(frame: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint a DataFrame, collecting its row count, size and ``metrics`` in the same pass."""
    row_size = " + ".join(
        _size_sql(_quote_identifier(f.name), f.dataType) for f in frame.schema
    )
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr(f"coalesce(sum(8L + {row_size}), 0) AS size"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    observed = observation.get
    return Measured(checkpointed, observed.pop("rows"), observed.pop("size"), observed)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _size_sql(expr: str, kind: DataType) -> str:
    """Return SQL for the number of bytes that a value occupies in a row."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        field_sizes = (
            _size_sql(f"{expr}.{_quote_identifier(f.name)}", f.dataType) for f in kind
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"16L + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(kind, AtomicType):
        return "8L"
    raise TypeError(f"cannot measure a column of type {kind.simpleString()}")
