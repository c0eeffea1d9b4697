"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    return _get_file_system(spark, path).exists(_to_hadoop_path(spark, path))


def is_directory(spark: SparkSession, path: str) -> bool:
    return _get_file_system(spark, path).isDirectory(_to_hadoop_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, for readers that do not use Hadoop's default file system."""
    return (
        _get_file_system(spark, path)
        .makeQualified(_to_hadoop_path(spark, path))
        .toUri()
        .toASCIIString()
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    matches = _get_file_system(spark, folder).globStatus(
        _to_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    )
    return sorted(match.getPath().toString() for match in matches or [])


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a staged file or directory to its final path. A file overwrites any existing target file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_system = _get_file_system(spark, target)
    file_system.mkdirs(_to_hadoop_path(spark, target).getParent())
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        _to_hadoop_path(spark, draft), _to_hadoop_path(spark, target), options
    )


def read_text(spark: SparkSession, path: str) -> str:
    with closing(
        _get_file_system(spark, path).open(_to_hadoop_path(spark, path))
    ) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    file_system = _get_file_system(spark, path)
    temp_path = _to_hadoop_path(spark, f"{path}.{uuid4().hex}.draft")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, _to_hadoop_path(spark, path)):
        raise FileExistsError(
            f"{path} could not be put in place; is another job writing there?"
        )


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = _to_hadoop_path(spark, _get_java_class(spark, "java.net.URI")(uri))
    file = _get_java_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    options = (
        _get_java_class(spark, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    with closing(
        _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
            file, options
        )
    ) as reader:
        return reader.getRecordCount()


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{str(parent).rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system = _get_file_system(spark, temp_dir)
    file_system.mkdirs(_to_hadoop_path(spark, temp_dir))
    file_system.deleteOnExit(_to_hadoop_path(spark, temp_dir))
    return temp_dir


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class by its fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _to_hadoop_path(spark: SparkSession, path: str | JavaObject) -> JavaObject:
    return _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    return _to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
