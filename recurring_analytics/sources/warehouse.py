"""Parquet warehouse access and shared storage locations.

Tables live in one folder, either as ``<name>.parquet`` (a file or folder) or
as a folder ``<name>``. Reads always project to the declared schema, so
extra columns are pruned at the scan and types are fixed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from recurring_analytics import schemas


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (possibly distributed) file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists and is a folder."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def write_and_swap(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet to a new folder, then put it in the place of ``path``.

    A failed write leaves the earlier table as it was. The replaced table
    moves to ``_replaced`` beside it, where Spark's readers do not look, and is
    never deleted here.
    """
    spark = rows.sparkSession
    folder, _, name = path.rstrip("/").rpartition("/")
    mark = uuid.uuid4().hex
    staged, replaced = f"{folder}/_staged/{name}-{mark}", f"{folder}/_replaced/{name}-{mark}"
    rows.write.parquet(staged)
    fs, target = _hadoop_path(spark, path.rstrip("/"))
    (_, new), (_, old) = _hadoop_path(spark, staged), _hadoop_path(spark, replaced)
    earlier = fs.exists(target)
    if earlier:
        fs.mkdirs(old.getParent())
        if not fs.rename(target, old):
            raise OSError(f"{path} could not be set aside")
    if not fs.rename(new, target):
        if earlier:
            fs.rename(old, target)
        raise OSError(f"{staged} could not be put in the place of {path}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty if absent)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A declared table with no rows, as a table looks before its first load."""
    return spark.createDataFrame([], schemas.RAW_SCHEMAS[name])


def create_if_absent(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Store a declared table without rows unless the folder has that table."""
    path = f"{tables_dir.rstrip('/')}/{name}"
    if not path_exists(spark, path) and not path_exists(spark, f"{path}.parquet"):
        empty_table(spark, name).write.parquet(path)


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    missing_ok: bool = False,
    with_ids: bool = False,
) -> DataFrame:
    """Read one warehouse table with its declared schema.

    The table is ``<name>.parquet`` (file or folder) or a folder ``<name>``
    in ``tables_dir``. The schema is given to the reader, so no job runs to
    infer it and only the declared columns are read. ``usage_events`` is read
    with the raw export's four columns; pass ``with_ids`` to read a loaded
    table's ``event_id`` too. With ``missing_ok`` an absent table reads as an
    empty table.
    """
    schema = schemas.RAW_SCHEMAS[name]
    if name == "usage_events" and with_ids:
        schema = schemas.USAGE_EVENTS
    base = tables_dir.rstrip("/")
    reader = spark.read.schema(schema)
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        try:
            # A table in partition folders has their column besides the declared ones.
            return reader.parquet(candidate).select(*schema.fieldNames())
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
    if missing_ok:
        return empty_table(spark, name)
    raise FileNotFoundError(f"table {name!r} not found in {tables_dir}")


class Tables:
    """Lazily read warehouse tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, tables_dir: str, missing_ok: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.missing_ok = missing_ok
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name, self.missing_ok)
        return self._cache[name]


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Read from the session. Only when it is unset and Spark runs in local mode
    is a fresh local folder created and registered as the checkpoint folder;
    on a cluster an unset checkpoint folder is an error.
    """
    sc = spark.sparkContext
    try:
        base = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        base = None
    current = sc.getCheckpointDir()
    if not base and current:
        base = current
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        base = tempfile.mkdtemp(prefix="recurring-analytics-")
    if not current:
        sc.setCheckpointDir(base)
    return base


def work_area(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for a job's stored output under ``checkpoint_base``."""
    return f"{checkpoint_base(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
