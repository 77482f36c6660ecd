"""Session settings, the shared working folder and small file-system helpers.

Jobs that publish tables write under the shared folder the cluster names in
``spark.checkpoint.dir`` (or, failing that, the session's table warehouse);
nothing is written to a machine-local temporary folder.  File listing goes through Hadoop's FileSystem API so that the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults for scoring runs: adaptive execution re-plans joins and coalesces
# small shuffle partitions at runtime, and skewed joins are split.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pulseboard", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    ``spark.checkpoint.dir`` is preferred.  A folder set at runtime with
    ``setCheckpointDir`` is reported by Spark with a per-application
    sub-folder; its parent is used so that a restarted application finds
    the tables of the run it resumes.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_folder(spark: SparkSession) -> str:
    """Root for tables written by jobs.

    The checkpoint folder when the session names one; otherwise the
    session's table warehouse (``spark.sql.warehouse.dir``), which is where
    Spark itself keeps managed tables and so is shared by every executor.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
    return root.rstrip("/")


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Rounds of an iterative job start from such tables: a lost executor costs a
    re-read instead of all rounds before.
    """
    path = f"{shared_folder(df.sparkSession)}/pulseboard_scratch/{name}/{new_run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the raw, staging, mart and monitor tables derived from
    one set of source extracts."""
    tail = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.rstrip("/").split("/")[-1])
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:10]
    return f"{shared_folder(spark)}/pulseboard_lake/{tail}_{digest}"


def new_run_id() -> str:
    """Sortable id for one run: UTC time then a random suffix."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}_{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def modified_at(spark: SparkSession, path: str) -> int | None:
    """When a file was last written (ms since 1970), or None if it does not exist."""
    fs, hpath = _fs(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime()) if fs.exists(hpath) else None


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """``path`` itself if it is a file, or the data files in that folder."""
    fs, hpath = _fs(spark, path)
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath)
                  if st.isFile() and not st.getPath().getName().startswith(("_", ".")))


def first_line(spark: SparkSession, path: str) -> str:
    """A text file's first line; the rest is not read."""
    fs, hpath = _fs(spark, path)
    java = spark.sparkContext._jvm.java
    stream = fs.open(hpath)
    try:
        return java.io.BufferedReader(java.io.InputStreamReader(stream, java.nio.charset.StandardCharsets.UTF_8)).readLine() or ""
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (overwriting); used for step markers."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from several driver threads.

    Small tables do not fill a cluster on their own; submitting their jobs
    together lets the scheduler run them side by side.  Results come back
    in task order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    tasks = list(tasks)
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def input_bytes(spark: SparkSession, paths) -> int:
    """Total bytes under the given paths (Hadoop content summary, no data read)."""
    total = 0
    for p in paths:
        fs, hpath = _fs(spark, p)
        if fs.exists(hpath):
            total += int(fs.getContentSummary(hpath).getLength())
    return total


def size_partitions(spark: SparkSession, total_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                    floor: int = 8) -> int:
    """Set the initial shuffle partition count from the input size.

    Adaptive execution coalesces small partitions afterwards, so the initial
    count errs high: one partition per ``target_bytes`` of input keeps each
    shuffle partition well inside executor memory at any scale.  Advisory
    size and file split size follow the same target.
    """
    n = max(floor, -(-total_bytes // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes))
    return n
