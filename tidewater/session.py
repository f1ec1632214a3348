"""Session helpers: a sensible local session for tests and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables, checkpoints and stream state.

    Uses ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir) when the
    deployment sets it. Only when neither is set does it fall back to a folder in the
    user's home on Hadoop's default file system and register it as the context's
    checkpoint dir. Off a local master that file system must be a shared one: a
    ``file:`` fallback would scatter the data over the nodes, so it is refused.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
        if fs.getScheme() == "file" and not (sc.master.startswith("local[") or sc.master == "local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        home = "file:/tmp/tidewater-" + uuid.uuid4().hex if fs.getScheme() == "file" else fs.getHomeDirectory().toString()
        root = f"{home.rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_checkpoint(spark: SparkSession, name: str) -> str:
    """A new, unused checkpoint location for one run of a job called ``name``."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "tables") -> DataFrame:
    """Write ``df`` once as Parquet to the shared checkpoint folder and read it from there.

    Used where several parts of one job read the same expensive intermediate table:
    the table is computed a single time, its lineage is cut, later reads take only the
    columns they need, and a lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = fresh_checkpoint(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """The intermediate tables of one job run, each removed once the job is past it.

    ``keep`` writes a table to a new folder of this run and reads it back; ``drop``
    deletes tables that ``keep`` made, and nothing else.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = fresh_checkpoint(spark, name)
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, *tables: DataFrame) -> None:
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            _, path = self._paths.pop(id(table))
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
