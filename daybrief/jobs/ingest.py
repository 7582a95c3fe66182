"""Ingest raw lines from the standby collector into typed tables.

Each line is routed to exactly one of three tables in the output directory: ``log`` (valid records,
partitioned by date), ``quarantine`` (rejected lines with their raw text) or ``headers``. All are
partitioned first by ``delivery``, a caller-supplied batch ID, so re-ingesting a delivery, even
with corrected lines, overwrites all of its rows without affecting other deliveries.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.operators.activity import with_date
from daybrief.sources import exports, schemas
from daybrief.sources.scratch import cached
from daybrief.sources.sinks import (
    get_partition_path,
    read_stored,
    replace_partition,
    replace_table,
)

_LINE_COLUMNS = "line_id bigint, file_name string"
_QUARANTINE_SCHEMA = f"{_LINE_COLUMNS}, line string, status string, delivery string"


@dataclass(frozen=True)
class ExportSpec:
    """The source table, target log, fields and parser for a raw export format."""

    lines: schemas.Table
    log: schemas.Table
    fields: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    has_headers: bool = False


FEED_LINES = ExportSpec(
    schemas.FEED_EXPORT,
    schemas.FEED_ACTIONS,
    exports.FEED_FIELDS,
    exports.parse_feed_lines,
)
MESSAGE_LINES = ExportSpec(
    schemas.MESSAGE_EXPORT,
    schemas.MESSAGE_ACTIONS,
    exports.MESSAGE_FIELDS,
    exports.parse_message_lines,
    has_headers=True,
)


def ingest(
    lines: DataFrame, export: ExportSpec, output: str, delivery: str = "all"
) -> None:
    """Parse ``lines`` once and route each line to an output table based on its status."""
    log_path = get_partition_path(f"{output}/log", "delivery", delivery)
    with cached(validate_lines(lines, export)) as parsed_df:
        replace_table(
            with_date(parsed_df.filter("status = 'ok'").drop("line", "status")),
            log_path,
            "date",
        )
        quarantine(parsed_df, output, delivery)
        if export.has_headers:
            _write_excluded_lines(
                parsed_df.filter("status = 'header'"), f"{output}/headers", delivery
            )


def validate_lines(lines: DataFrame, export: ExportSpec) -> DataFrame:
    """Parse and validate lines, nulling out the raw text of valid ones to save memory.

    Parsing costs far more than reading, so input with few partitions is repartitioned to use all cores.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(parallelism, "line_id")
    return export.parse(lines).withColumn(
        "line", F.expr("if(status = 'ok', NULL, line)")
    )


def quarantine(parsed_df: DataFrame, output: str, delivery: str) -> None:
    """Write the lines rejected by ``validate_lines`` to the quarantine table."""
    _write_excluded_lines(
        parsed_df.filter("status NOT IN ('ok', 'header')"),
        f"{output}/quarantine",
        delivery,
    )


def read_ingested_lines(
    spark: SparkSession, export: ExportSpec, output: str
) -> DataFrame:
    """Read line_id, file_name, status and the typed fields for every line in all three tables."""
    fields_ddl = ", ".join(
        f"{name} {export.log.columns[name].simpleString()}" for name in export.fields
    )
    schema = f"{_LINE_COLUMNS}, {fields_ddl}, delivery string, date date"
    lines = read_stored(spark, f"{output}/log", schema).withColumn(
        "status", F.lit("ok")
    )
    for table in ("quarantine", "headers"):
        excluded_lines = read_stored(spark, f"{output}/{table}", _QUARANTINE_SCHEMA)
        lines = lines.unionByName(excluded_lines, allowMissingColumns=True)
    return lines.select("line_id", "file_name", "status", *export.fields)


def _write_excluded_lines(parsed_df: DataFrame, path: str, delivery: str) -> None:
    excluded_lines = parsed_df.select("line_id", "file_name", "line", "status").hint(
        "rebalance"
    )
    replace_partition(excluded_lines, path, "delivery", delivery)
