"""Making this package importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import orderlake
from orderlake.session import shared_root

_sent: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Make a session ready for jobs that run Python in tasks and keep tables in the shared folder.

    Texts reach Python in batches of a few MB, however long they are, so that
    workers need little memory.
    """
    send_package(spark)
    shared_root(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def send_package(spark: SparkSession) -> None:
    """Send the package to the executors, once for each application.

    Workers then import it like any module, so what a module caches is kept
    between tasks.  Spark serves the archive from its driver; no shared folder is
    needed.
    """
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    root = Path(orderlake.__file__).parent
    archive = shutil.make_archive(tempfile.mkdtemp(prefix="orderlake-") + "/orderlake", "zip", root.parent, root.name)
    context.addPyFile(archive)
    _sent.add(context.applicationId)
