"""Per-file Bloom filters on account IDs, used for data skipping.

These are split-block Bloom filters: an ID hashes to one block of eight 64-bit words and sets one
bit in each. Each block is a row, so Spark builds filters with ``bit_or`` and probes them with a
join. A filter uses 26 to 52 bits per account, with a worst-case false positive rate of 1 in 10,000.

Filters are only used to skip files. A file without a complete filter is always scanned.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief.functions.dates import on_dates
from daybrief.operators.accounts import account_columns
from daybrief.sources import files, sinks
from daybrief.sources.inventory import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    IDENTITY_SQL,
    list_files,
    collect_paths,
)
from daybrief.sources.revisions import DatedTable

IDS_PER_BLOCK = 20
# More IDs would cause false positives in many files, so all files are scanned without probing.
MAX_PROBED_IDS = 10_000

_BLOCK_INDEX_SQL = "xxhash64(id, 'block') & (blocks - 1)"
_BIT_MASKS = {
    f"word{index}": f"shiftleft(1L, int(shiftright(xxhash64(id), {6 * index}) & 63))"
    for index in range(8)
}
_NUMERIC_FIELDS = ", ".join(
    f"{name} bigint" for name in ("blocks", "block", *_BIT_MASKS, "parts")
)
_SCHEMA = f"{IDENTITY_SCHEMA}, {_NUMERIC_FIELDS}, date date"


class AccountBloomFilters:
    """Bloom filters on the user and receiver IDs of a date-partitioned ``table`` in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, table: DatedTable):
        self._spark = spark
        self._schema = table.schema
        self._data = f"{folder}/{table.name}"
        self._path = f"{folder}/account_filters/{table.name}"

    def exist(self) -> bool:
        """Return whether the filters have been built."""
        return files.exists(self._spark, self._path)

    def update(self) -> int:
        """Ensure every data file has a filter and return the number of files scanned.

        Filters for new files are appended. If a file was removed, all filters in its date
        partition are rebuilt.
        """
        if not files.exists(self._spark, self._data):
            return 0
        data_files = list_files(self._spark, self._data, dated=True)
        indexed_files = self._covered()
        valid_files = indexed_files.filter("is_complete").join(
            data_files, IDENTITY_COLUMNS, "semi"
        )
        stale_dates = (
            indexed_files.join(valid_files, IDENTITY_COLUMNS, "anti")
            .select("date")
            .distinct()
            .collect()
        )
        is_stale = on_dates([day for (day,) in stale_dates]).eqNullSafe(True)
        reindex_files = data_files.filter(is_stale)
        new_files = data_files.filter(~is_stale).join(
            valid_files, IDENTITY_COLUMNS, "anti"
        )
        reindex_paths = collect_paths(reindex_files)
        new_paths = collect_paths(new_files)
        if new_paths:
            writer = sinks.build_partitioned_writer(
                self._build(new_files, new_paths), "date"
            )
            writer.mode("append").parquet(self._path)
        if reindex_paths:
            sinks.replace_partitions(
                self._build(reindex_files, reindex_paths), self._path, "date"
            )
        return len(reindex_paths) + len(new_paths)

    def rows_to_search(self, ids: DataFrame) -> DataFrame:
        """Read the table, skipping files known to contain none of ``ids`` (a single column)."""
        if not self.exist() or ids.limit(MAX_PROBED_IDS + 1).count() > MAX_PROBED_IDS:
            return sinks.read_stored(self._spark, self._data, self._schema)
        filters = self._stored()
        # Block counts are powers of two, so at most a few dozen values are collected.
        block_counts = {
            size or 1 for (size,) in filters.select("blocks").distinct().collect()
        } | {1}
        probes = (
            ids.toDF("id")
            .select(
                F.col("id").cast("long"),
                F.explode(F.lit(sorted(block_counts))).alias("blocks"),
            )
            .selectExpr(
                "blocks AS own_blocks", f"{_BLOCK_INDEX_SQL} AS own_block", "id"
            )
        )
        all_bits_set = " AND ".join(
            f"{word} & {mask} <> 0" for word, mask in _BIT_MASKS.items()
        )
        might_contain = F.expr(
            f"blocks = own_blocks AND block = own_block AND {all_bits_set}"
        )
        candidate_files = (
            filters.join(F.broadcast(probes), might_contain, "semi")
            .select(IDENTITY_COLUMNS)
            .distinct()
        )
        skipped_files = (
            self._covered()
            .filter("is_complete")
            .join(candidate_files, IDENTITY_COLUMNS, "anti")
        )
        data_files = list_files(self._spark, self._data, dated=True)
        paths = collect_paths(data_files.join(skipped_files, IDENTITY_COLUMNS, "anti"))
        return (
            self._read(paths)
            if paths
            else sinks.create_empty_df(self._spark, self._schema)
        )

    def _build(self, data_files: DataFrame, paths: list[str]) -> DataFrame:
        """Build each file's non-empty filter blocks, or one placeholder row if it has none."""
        df = self._read(paths)
        file_window = Window.partitionBy(IDENTITY_COLUMNS)
        min_blocks = F.ceil(F.count("*").over(file_window) / IDS_PER_BLOCK)
        explode_ids_sql = f"explode(array({', '.join(account_columns(df))})) AS id"
        blocks = (
            df.selectExpr(*IDENTITY_SQL, explode_ids_sql)
            .dropna()
            .distinct()
            .withColumn("blocks", F.pow(2, F.ceil(F.log2(min_blocks))).cast("long"))
            .groupBy(
                *IDENTITY_COLUMNS, "blocks", F.expr(_BLOCK_INDEX_SQL).alias("block")
            )
            .agg(
                *(
                    F.expr(f"bit_or({mask}) AS {word}")
                    for word, mask in _BIT_MASKS.items()
                )
            )
        )
        return data_files.join(blocks, IDENTITY_COLUMNS, "left").withColumn(
            "parts", F.count("*").over(file_window)
        )

    def _covered(self) -> DataFrame:
        """Return the files that have a filter. An interrupted write may leave ``parts`` missing."""
        is_complete = F.expr("count(*) = max(parts) AS is_complete")
        return self._stored().groupBy(*IDENTITY_COLUMNS, "date").agg(is_complete)

    def _stored(self) -> DataFrame:
        return sinks.read_stored(self._spark, self._path, _SCHEMA)

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )
