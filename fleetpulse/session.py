"""Where jobs keep the tables, checkpoints and state they own.

Jobs that store results write under the session's checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster is a shared file system every executor can reach. A session without one
gets a folder in its warehouse, which is shared as well. Each run takes a new
sub-folder, so nothing written by an earlier run is ever removed.
"""

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets one in the warehouse if there is none yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                                 or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
    return context.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fleetpulse/{name}-{uuid.uuid4().hex[:12]}"
