"""Replay a stored table through a streaming job for backfills or restart testing."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tallyworks.functions.numbers import hash_bucket
from tallyworks.sources.storage import Location
from tallyworks.streaming.job import StreamJob


def replay_table(job: StreamJob, df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Write ``df`` to the job's input directory in batches and return the job's result.

    Rows are hashed into batches regardless of order, so most arrive late. The job is stopped
    before the last batch, then restarted from its checkpoint to process it.
    """
    spark = df.sparkSession
    staging = f"{job.folder}/staging/{uuid.uuid4().hex}"
    bucketed_df = df.withColumn(
        "delivery", hash_bucket(monotonically_increasing_id(), n_batches)
    )
    bucketed_df.write.partitionBy("delivery").format(job.file_format).save(staging)
    batch_dirs = Location(spark, staging).subfolders()

    for run_batch_dirs in (batch_dirs[:-1], batch_dirs[-1:]):
        with job.running(processingTime="0 seconds") as queries:
            for batch_dir in run_batch_dirs:
                Location(spark, f"{staging}/{batch_dir}").move_to(
                    f"{job.inbox}/{uuid.uuid4().hex}"
                )
                for query in queries:
                    query.processAllAvailable()
    return job.result()
