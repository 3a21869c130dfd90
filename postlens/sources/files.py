"""Small file-system helpers that work for any Hadoop-supported path."""

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files in a folder and the folders below it; a single file counts as one."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getFileCount())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a visible file; names starting with _ or . are hidden."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    root = str(fs.makeQualified(p).toUri().getPath()).rstrip("/")
    files = fs.listFiles(p, True)
    while files.hasNext():
        rel = str(files.next().getPath().toUri().getPath())[len(root):].strip("/")
        if not any(part.startswith(("_", ".")) for part in rel.split("/")):
            return True
    return False


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming checkpoint has committed at least one batch."""
    fs, p = _fs_path(spark, f"{checkpoint.rstrip('/')}/commits")
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, visible at once and whole; an existing one is an error."""
    fs, p = _fs_path(spark, path)
    fs.create(p, False).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if there is no such folder."""
    fs, p = _fs_path(spark, path)
    return sorted(str(f.getPath().getName()) for f in fs.listStatus(p)) if fs.exists(p) else []
