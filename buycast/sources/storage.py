"""I/O for output directories, tables and small JSON documents on any Spark-supported file system.

Results are always written to a library-defined subdirectory of the output directory, so a rerun
overwrites previous results without touching anything else in that directory.
"""

import json
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from buycast.functions.sql_text import quoted
from buycast.operators.frames import create_small_df
from buycast.session import get_shared_dir

# These are Spark's defaults, but clusters often override them.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the cluster's shared directory."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_committed_children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories that contain a committed write."""
    file_system, marker_glob = _resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    return [
        status.getPath().getParent().getName()
        for status in file_system.globStatus(marker_glob)
    ]


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all existing output and writes a ``_SUCCESS`` marker."""
    return df.write.mode("overwrite").options(**_OVERWRITE_OPTIONS)


def write_table(df: DataFrame, output: str, name: str, *partition_by: str) -> DataFrame:
    """Write the Parquet table ``output/name`` and return a DataFrame that reads it back."""
    path = f"{output}/{name}"
    overwrite_writer(df).partitionBy(*partition_by).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.select(*map(quoted, df.columns)) if partition_by else written


def write_bucketed(df: DataFrame, output: str, name: str, key: str) -> DataFrame:
    """Like ``write_table``, but bucket by ``key`` so that joins on it do not shuffle this side.

    Spark stores bucketing metadata in its catalog, so the table is registered there under a name
    derived from its path.
    """
    spark = df.sparkSession
    path = qualify_path(spark, f"{output}/{name}")
    table_name = f"buycast_{name}_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        overwrite_writer(df.repartition(n_buckets, key))
        .bucketBy(n_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=path)
    return spark.table(table_name)


def write_document(
    spark: SparkSession, document: object, output: str, name: str
) -> None:
    """Write plain Python values as the JSON document ``output/name``."""
    json_df = create_small_df(spark, [(json.dumps(document),)], "value string")
    overwrite_writer(json_df.coalesce(1)).text(f"{output}/{name}")


def read_document(spark: SparkSession, output: str, name: str):
    """Read and parse a JSON document written by ``write_document``."""
    return json.loads(spark.read.text(f"{output}/{name}").first()[0])
