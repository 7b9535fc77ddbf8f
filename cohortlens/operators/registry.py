"""Model packages in use: one pointer, replaced only by who has seen the current one.

Packages lie below ``<root>/packages``.  ``<root>/deployed`` holds one small file
per deployment, numbered upwards, with the path of its package; the highest
number is in use.  A deployment creates the next number and fails if that file
exists, so of two writers who saw the same package only one succeeds.  This
needs a file system that creates a file only once, such as HDFS.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from .models import FittedModel, load_package, save_package


def _file(spark: SparkSession, path: str):
    """A path of the cluster's file system, and that file system."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def deployed(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number of the last deployment and path of the package in use; ``(0, None)`` before the first.

    A writer that was lost before it had written the path leaves an empty file, which is passed over."""
    folder, fs = _file(spark, f"{root}/deployed")
    names = sorted((f.getPath().getName() for f in fs.listStatus(folder)), reverse=True) if fs.exists(folder) else []
    for name in names:
        line = spark.read.text(f"{root}/deployed/{name}").first()
        if line:
            return int(names[0]), line["value"]
    return (int(names[0]) if names else 0), None


def deploy(spark: SparkSession, root: str, model: FittedModel, seen: int) -> bool:
    """Save ``model`` and put it to use, unless another was deployed after number ``seen``."""
    path = save_package(spark, model, f"{root}/packages/{uuid.uuid4().hex}")
    pointer, fs = _file(spark, f"{root}/deployed/{seen + 1:012d}")
    try:
        out = fs.create(pointer, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    out.write(bytearray(path, "utf-8"))
    out.close()
    return True


def in_use(spark: SparkSession, root: str) -> tuple[int, FittedModel]:
    """Number and model of the package in use."""
    number, path = deployed(spark, root)
    if path is None:
        raise LookupError(f"no package is deployed in {root}")
    return number, load_package(spark, path)
