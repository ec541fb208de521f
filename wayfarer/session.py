"""Session settings and file-system helpers shared by the jobs.

Folders a job writes for its own bookkeeping live under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never on a machine-local path,
so that lost executors and restarted drivers can still find them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor and the driver share"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/wayfarer/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that several later steps read, so the
    input behind them is read once and a lost executor does not send Spark
    back to the source.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_stream(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Follow a Parquet table, a folder of files or a single file, as a stream."""
    fs, p = _fs(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # Streams follow folders only, so a single file is picked out of its own.
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a hidden sibling, then
    rename it into place. Fails if the file already exists, so two writers
    racing for the same name cannot both succeed."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise FileExistsError(f"{path} already exists")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly in a folder (none if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isFile() and not s.getPath().getName().startswith((".", "_"))
    ]


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Visible data files below a folder (recursively) with their sizes."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    found = []
    while it.hasNext():
        st = it.next()
        rel = st.getPath().toString()[len(p.toString()):]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        found.append((st.getPath().toString(), int(st.getLen())))
    return found


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
