"""Session settings the library reads.

Jobs that cut lineage or keep progress logs write under the checkpoint
directory the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a cluster). The library never invents one; callers that run
without it (local tests) set it before calling.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises when none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint directory")
    return d.rstrip("/")


def apply_recommended(spark: SparkSession) -> None:
    """Runtime settings the jobs are tuned for (all can be changed at run time)."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def ship_package() -> None:
    """Serialize this package's Python functions by value for Python workers.

    Pandas UDFs defined here then run on executors that do not have the
    package installed; only pandas, numpy and pyarrow are needed there.
    """
    import sys

    from pyspark import cloudpickle

    pkg = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(pkg)
    except ValueError:
        pass
