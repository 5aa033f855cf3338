"""The trade feed as a Spark data source.

Collection is replayable only if every response is landed before anything
is derived from it, so the feed is a source of landed responses: one input
partition -- one independent read unit -- per enabled pair, each running a
fetch for that pair on an executor.  The fetch shipped here replays landed
responses from Parquet, pushing the pair filter into the file scan.

Worker code in this module imports nothing from the rest of the package, so
the source can be shipped to Python workers by value.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FEED_SCHEMA = "batch_id BIGINT, symbol STRING, requested_at TIMESTAMP, status INT, body STRING"
ROWS_AT_ONCE = 64
FEED_COLUMNS = ["batch_id", "symbol", "requested_at", "status", "body"]


class PairPartition(InputPartition):
    """Read unit of one pair."""

    def __init__(self, symbol: str):
        super().__init__(symbol)
        self.symbol = symbol


class TradeFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["replay_path"]
        self.symbols = json.loads(options["symbols"])

    def partitions(self):
        return [PairPartition(s) for s in self.symbols]

    def read(self, partition: PairPartition):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds
        import pyarrow.parquet as pq

        dataset = ds.dataset(self.path, format="parquet")
        schema = pa.schema([dataset.schema.field(c) for c in FEED_COLUMNS])
        wanted = pc.field("symbol") == partition.symbol

        def batches():
            # A scan would decode whole row groups, bodies of all pairs included; this decodes few rows at a time.
            for fragment in dataset.get_fragments(filter=wanted):
                groups = [g.id for part in fragment.split_by_row_group(wanted) for g in part.row_groups]
                with fragment.open() as file:
                    for batch in pq.ParquetFile(file).iter_batches(ROWS_AT_ONCE, groups, FEED_COLUMNS, use_threads=False):
                        yield batch.filter(pc.equal(batch.column("symbol"), partition.symbol)).select(FEED_COLUMNS).cast(schema)

        seen: set[int] = set()
        for batch in batches():
            # A response landed twice is one response: keep first sightings.
            # Only the ids pass through Python; bodies stay in Arrow.
            keep = []
            for i, batch_id in enumerate(batch.column("batch_id").to_pylist()):
                if batch_id not in seen:
                    seen.add(batch_id)
                    keep.append(i)
            if keep:
                yield batch.take(pa.array(keep, type=pa.int64()))


class TradeFeedSource(DataSource):
    """``spark.read.format("tradefeed")``: options ``replay_path`` and ``symbols`` (JSON list)."""

    @classmethod
    def name(cls) -> str:
        return "tradefeed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema):
        return TradeFeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source, shipping this module to Python workers by value."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TradeFeedSource)


def read_feed(spark: SparkSession, replay_path: str, symbols: list[str]) -> DataFrame:
    """Landed responses of ``symbols`` replayed through the feed source."""
    register(spark)
    return (spark.read.format("tradefeed").option("replay_path", replay_path)
            .option("symbols", json.dumps(sorted(symbols))).load())
