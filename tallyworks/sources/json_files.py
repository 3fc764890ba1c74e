"""Read and write small JSON files, such as model parameters and evaluation reports."""

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.storage import Location

logger = logging.getLogger(__name__)


def write_json(spark: SparkSession, content: dict[str, Any], path: str) -> None:
    """Write a new JSON file atomically."""
    Location(spark, path).publish_text(json.dumps(content, indent=1))


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by :func:`write_json`."""
    return json.loads(Location(spark, path).read_text())


def publish_report(metrics: DataFrame, path: str) -> dict[str, Any]:
    """Save a one-row aggregate as a new JSON file, log it, and return it."""
    report = metrics.first().asDict()
    write_json(metrics.sparkSession, report, path)
    logger.info("%s: %s", path, report)
    return report
