"""Session settings and the shared work folder.

Jobs never pick a machine-local temporary folder: everything they persist
(checkpoints, written datasets, models, stream progress) goes below the
session's ``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stratus",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on; cluster settings come from spark-defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Unset, a local session uses a folder below its warehouse and registers it as
    the checkpoint folder. On a cluster that could be one machine's disk, so there
    a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured
    else:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
        elif not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stratus_checkpoints"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


WORKSPACE_CONF = "spark.stratus.workspace"


def _workspace(spark: SparkSession) -> str:
    """Name of the workspace below the checkpoint root (session setting ``spark.stratus.workspace``)."""
    return spark.conf.get(WORKSPACE_CONF, "default")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/stratus/{_workspace(spark)}/{purpose}/{uuid.uuid4().hex}"


def stable_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fixed folder of the workspace, reused across runs (prepared datasets, tuned models)."""
    return f"{checkpoint_root(spark)}/stratus/{_workspace(spark)}/{purpose}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def mark_complete(spark: SparkSession, folder: str, attempt: str = "") -> None:
    """Write ``folder/_COMPLETE`` naming the finished attempt (a sub-folder); the marker is written last."""
    fs, hpath = _fs(spark, folder.rstrip("/") + "/_COMPLETE")
    out = fs.create(hpath, True)
    out.write(bytearray(attempt.encode("utf-8")))
    out.close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, folder.rstrip("/") + "/_COMPLETE")


def completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt folder named by ``folder/_COMPLETE``, or None when no attempt has finished."""
    fs, hpath = _fs(spark, folder.rstrip("/") + "/_COMPLETE")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    name = reader.readLine()
    reader.close()
    return f"{folder.rstrip('/')}/{name}" if name else None


def new_attempt(folder: str) -> tuple[str, str]:
    """A fresh attempt sub-folder of ``folder``: (name, full path). Concurrent runs never share one."""
    name = f"attempt-{uuid.uuid4().hex}"
    return name, f"{folder.rstrip('/')}/{name}"


@functools.lru_cache(maxsize=1)
def code_digest() -> str:
    """A digest of this package's source as loaded, so results saved by other code are never reused."""
    import hashlib
    import pathlib
    digest = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parent
    for path in sorted(root.rglob("*.py")):
        digest.update(str(path.relative_to(root)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the package source and of the paths with the size and modification time of their files."""
    import hashlib
    digest = hashlib.sha1()
    digest.update(code_digest().encode())
    for p in paths:
        fs, hpath = _fs(spark, p)
        digest.update(p.encode())
        if not fs.exists(hpath):
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:16]
