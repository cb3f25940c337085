"""Session settings for running the jobs on a large cluster.

The library never changes the settings of a session it is given; these are
the settings a deployment starts from.  Partition counts follow the input
size so each shuffle partition stays near the advisory size whatever the
scale; adaptive execution then coalesces small partitions and splits skewed
join partitions at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes per scan split and per shuffle partition.
PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions for an input of ``input_bytes`` so each holds about ``partition_bytes``."""
    return max(minimum, math.ceil(input_bytes / partition_bytes))


def cluster_settings(input_bytes: int | None = None) -> dict[str, str]:
    """Settings for large inputs: adaptive execution with skew splitting, 256 MB scan
    splits and shuffle partitions, a bounded broadcast size, UTC session time."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.showConsoleProgress": "false",
        "spark.ui.enabled": "false",
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    return conf


def builder_with(settings: dict[str, str], app_name: str = "quarry") -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    for k, v in settings.items():
        b = b.config(k, v)
    return b


_SHIPPED: dict[int, set[str]] = {}


def ship_packages(spark: SparkSession, *package_dirs: str) -> None:
    """Make Python packages importable on the executors by zipping each package folder and
    registering it with ``SparkContext.addPyFile`` (once per context and package).

    Needed when the code runs from a source checkout rather than an installed
    package and a job runs Python on executors (footer reads, grouped pandas
    functions).  The zip is written next to the driver and served by Spark.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    done = _SHIPPED.setdefault(id(sc), set())
    for folder in package_dirs:
        folder = os.path.abspath(folder)
        if folder in done:
            continue
        name = os.path.basename(folder.rstrip("/"))
        target = os.path.join(tempfile.mkdtemp(prefix=f"{name}-code-"), f"{name}.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _, files in os.walk(folder):
                if "__pycache__" in root:
                    continue
                for f in files:
                    if f.endswith(".py"):
                        path = os.path.join(root, f)
                        zf.write(path, os.path.relpath(path, os.path.dirname(folder)))
        sc.addPyFile(target)
        done.add(folder)


def ship_quarry(spark: SparkSession) -> None:
    """Ship this library's own package to the executors (see ``ship_packages``)."""
    import os

    ship_packages(spark, os.path.dirname(os.path.abspath(__file__)))
