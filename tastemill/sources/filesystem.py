"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they accept the same URIs and credentials as Spark's readers.
"""

from collections.abc import Iterable
from contextlib import closing, suppress

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Matches the files that a complete or partial Spark write leaves in its output directory.
_SPARK_OUTPUT = "{part-*,.part-*,_SUCCESS,._SUCCESS.crc,_temporary,.spark-staging-*}"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = location.getFileSystem(_get_hadoop_conf(spark))
    # Use the raw local file system to avoid writing checksum files.
    is_local = is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.LocalFileSystem"
    )
    return (fs.getRaw() if is_local else fs), location


def exists(spark: SparkSession, pattern: str) -> bool:
    return len(_glob_status(spark, pattern)) > 0


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, location = resolve(spark, path)
    return fs.isDirectory(location)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names from a single listing, or an empty list if it does not exist."""
    if not (statuses := _glob_status(spark, f"{folder}/*")):
        return []
    # Fetch the paths as one string to avoid a JVM round trip per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        f",{listing[1:-1]}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[
            1:
        ]
    )


def fingerprint(spark: SparkSession, pattern: str) -> int | None:
    """Return a hash that changes when a file under the pattern is added, removed or rewritten. Reads metadata only."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(pattern)
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def require_input(spark: SparkSession, pattern: str) -> None:
    if not exists(spark, pattern):
        raise FileNotFoundError(f"Input not found: {pattern}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the directory contains anything other than Spark output, so a mistyped path cannot delete user files."""
    if len(_glob_status(spark, f"{path}/*")) > len(
        _glob_status(spark, f"{path}/{_SPARK_OUTPUT}")
    ):
        raise FileExistsError(
            f"Refusing to replace {path}: it holds files that no Spark job wrote there"
        )


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode after checking that ``path`` is safe to replace."""
    require_replaceable(df.sparkSession, path)
    return df.write.mode("overwrite")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, location = resolve(spark, path)
    with closing(fs.open(location)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    fs, location = resolve(spark, path)
    with closing(fs.create(location, True)) as stream:
        stream.write(text.encode())


def read_or_init_text(spark: SparkSession, path: str, text: str) -> str:
    """Return the contents of a small file, initializing it with ``text`` if it is missing or empty."""
    if exists(spark, path) and (existing_text := read_text(spark, path)):
        return existing_text
    write_text(spark, path, text)
    return text


def concatenate(spark: SparkSession, sources: Iterable[str], target: str) -> None:
    """Concatenate the source files in order, overwriting ``target``. Only a buffer is held in memory."""
    fs, location = resolve(spark, target)
    with closing(fs.create(location, True)) as output:
        for source_fs, source in (resolve(spark, path) for path in sources):
            with closing(source_fs.open(source)) as stream:
                stream.transferTo(output)


def remove_own(files, location) -> None:
    """Recursively delete a directory created by this process. Never pass any other path."""
    # Cleanup failures must not fail the job, and the JVM may already have shut down at exit.
    with suppress(Py4JError, OSError):
        files.delete(location, True)


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _glob_status(spark: SparkSession, pattern: str):
    fs, location = resolve(spark, pattern)
    return fs.globStatus(location) or []
