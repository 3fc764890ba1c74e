"""Handle rejected input rows by quarantining them or failing the job."""

from pyspark.sql import DataFrame

from tallyworks.errors import RejectedRowError
from tallyworks.sources.storage import Location


def quarantine_or_fail(rejected: DataFrame, quarantine_dir: str | None) -> None:
    """Quarantine rejected rows or raise an error. Each row must have a ``reason``.

    If ``quarantine_dir`` is None (strict mode), any rejected row raises ``RejectedRowError``
    with that row in the message. Otherwise the rows are appended to the directory as Parquet,
    skipping those written by an earlier run so that reruns are idempotent.
    """
    if quarantine_dir is None:
        first_row = rejected.first()
        if first_row is not None:
            fields = first_row.asDict()
            raise RejectedRowError(f"Refused a row ({fields.pop('reason')}): {fields}")
        return
    spark = rejected.sparkSession
    if Location(spark, quarantine_dir).exists():
        rejected = rejected.exceptAll(
            spark.read.schema(rejected.schema).parquet(quarantine_dir)
        )
    rejected.write.mode("append").parquet(quarantine_dir)
