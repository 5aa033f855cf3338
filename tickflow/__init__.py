"""tickflow: market-trade pipelines on Apache Spark.

Decodes raw exchange trade responses, types them and adds notional value
and taker direction, keeps a lake of trades partitioned by day and pair,
builds open/high/low/close/volume candles in batch or with Structured
Streaming, and runs data-quality checks over every layer.

Sub-packages:

* ``functions``  -- column expressions (times, buckets, paths, numbers).
* ``operators``  -- DataFrame -> DataFrame transformations.
* ``sources``    -- readers, the trade-feed data source, sinks and the lake.
* ``plans``      -- end-to-end jobs and the named queries over a table folder.
* ``streaming``  -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
