"""Small file-system helpers over Hadoop's FileSystem API.

They go through the JVM so that the same code works on local disks and on
the cluster's shared file systems (HDFS, object stores).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


#: Makes a write leave ``_SUCCESS`` also where the cluster turns that off, as :func:`has_table` relies on it.
MARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


#: Trip ids are long random text, which zstd halves and Spark's default codec leaves as it is.
COMPACT = {"compression": "zstd"}

#: At most so many data files in a folder are no small files. Nor are files of at least this share of the size that
#: Spark aims at for a shuffled partition: compressed by column, a whole such partition takes about twice that share.
FEW_FILES, GOOD_FILE_SHARE = 8, 1 / 16


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a write of a table at ``path`` has finished: only that leaves ``_SUCCESS``."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds data files and no write of them is unfinished."""
    fs, p = _fs_and_path(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return "_temporary" not in names and any(n.endswith(".parquet") for n in names)


def well_filled(spark: SparkSession, path: str) -> bool:
    """Whether a table isn't split into many small files, so that shuffling its rows once more wouldn't give much larger ones."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    held = fs.getContentSummary(p)
    n = held.getFileCount()
    aim = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
    return n <= FEW_FILES * held.getDirectoryCount() or held.getLength() >= GOOD_FILE_SHARE * aim * n


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Replace the small text file at ``path``; a stop while writing leaves it incomplete, which reads as ''."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(f"{text}\n".encode()))
    out.close()


def read_note(spark: SparkSession, path: str) -> str:
    """Text written by :func:`write_note`; '' if there is none or its writing was cut off."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return ""
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text[:-1] if text.endswith("\n") else ""


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Where that is unset (a
    local session, as in tests) a fresh local folder is taken and set as
    the checkpoint folder; on a cluster an unset value is an error, because
    a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="tripmart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared work root."""
    return f"{work_root(spark)}/tripmart/{purpose}-{uuid.uuid4().hex[:12]}"


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this process created in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
