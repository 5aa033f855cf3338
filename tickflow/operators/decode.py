"""Decoding landed trade responses.

A response is accepted when its status is 200 and its body is a complete
JSON array of objects (white space allowed).  Accepted bodies are parsed
JVM-side against the fixed wire schema and exploded to one row per trade;
everything else goes to the rejects with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.schemas import WIRE_BODY

REASON_HTTP_STATUS = "http_status"
REASON_BAD_BODY = "bad_body"


def distinct_batches(responses: DataFrame) -> DataFrame:
    """One row per ``batch_id``; a response landed twice is a copy."""
    return responses.dropDuplicates(["batch_id"])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``trades`` (parsed array or NULL), ``accepted`` and ``reason``.

    ``from_json`` alone would read an error object as a one-element array and
    ignore what follows an array.  So the body is parsed as a field with another
    one behind it, the body's hash, which is only found if the body is one whole
    JSON value, and it must be an array whose every element parsed as an object.
    """
    whole = F.from_json(
        F.concat(F.lit('{"body":'), "body", F.lit(',"end":'), F.xxhash64("body"), F.lit("}")),
        T.StructType([T.StructField("body", WIRE_BODY), T.StructField("end", T.LongType())]),
        {"allowSingleQuotes": "false"},
    )
    parsed = responses.withColumns({
        "_n": F.json_array_length("body"),
        "_whole": whole,
    }).withColumn("trades", F.when(F.col("_whole.end") == F.xxhash64("body"), F.col("_whole.body")))
    good_status = F.col("status").isNotNull() & (F.col("status") == 200)
    good_body = (
        F.col("body").isNotNull()
        & F.col("_n").isNotNull()
        & F.col("trades").isNotNull()
        & (F.size("trades") == F.col("_n"))
        & F.forall("trades", lambda t: t.isNotNull())
    )
    return parsed.withColumns({
        "accepted": F.coalesce(good_status & good_body, F.lit(False)),
        "reason": F.when(~F.coalesce(good_status, F.lit(False)), F.lit(REASON_HTTP_STATUS))
                   .when(~F.coalesce(good_body, F.lit(False)), F.lit(REASON_BAD_BODY)),
    }).drop("_n", "_whole")


def accepted_responses(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted responses with their parsed ``trades`` array, one row per batch."""
    src = distinct_batches(responses) if dedupe else responses
    return classify_responses(src).where("accepted").drop("accepted", "reason")


def explode_trades(accepted: DataFrame) -> DataFrame:
    """One row per array element: batch_id, symbol, 0-based pos and the wire fields."""
    return accepted.select("batch_id", "symbol", F.posexplode("trades").alias("pos", "t")).select(
        "batch_id", "symbol", F.col("pos").cast("int").alias("pos"),
        "t.id", "t.price", "t.qty", "t.quoteQty", "t.time", "t.isBuyerMaker", "t.isBestMatch",
    )


def decode_responses(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted response bodies as wire trades, text fields exactly as received."""
    return explode_trades(accepted_responses(responses, dedupe))


def response_rejects(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """The quarantine: responses that carry no usable trade array, with the reason."""
    src = distinct_batches(responses) if dedupe else responses
    return (classify_responses(src).where(~F.col("accepted"))
            .select("batch_id", "symbol", "status", "reason"))


def batch_sizes(responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per accepted batch, the number of trades in its array (0 for an empty array)."""
    return accepted_responses(responses, dedupe).select(
        "batch_id", "symbol", F.size("trades").cast("long").alias("stored"))


# Reference SQL (DuckDB): one row per batch with its acceptance verdict.
ACCEPTED_RESPONSES_CTE = """
resp AS (SELECT DISTINCT ON (batch_id) batch_id, symbol, requested_at, status, body FROM landed_responses),
typed AS (SELECT *, CASE WHEN status = 200 AND body IS NOT NULL AND json_valid(body)
                         THEN json_type(body) END AS jt FROM resp),
acc AS (
  SELECT batch_id, symbol, requested_at, status, body,
         CASE WHEN jt = 'ARRAY'
              THEN coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'),
                                                         lambda x: json_type(x) = 'OBJECT')), true)
              ELSE false END AS accepted
  FROM typed)"""

# Reference SQL (DuckDB): accepted bodies exploded to wire trades.
DECODED_CTE = ACCEPTED_RESPONSES_CTE + """,
arr AS (SELECT batch_id, symbol,
               from_json(body, '[{"id":"BIGINT","price":"VARCHAR","qty":"VARCHAR","quoteQty":"VARCHAR",
                                  "time":"BIGINT","isBuyerMaker":"BOOLEAN","isBestMatch":"BOOLEAN"}]') AS trades
        FROM acc WHERE accepted),
dec AS (
  SELECT batch_id, symbol, CAST(i - 1 AS INTEGER) AS pos, trades[i].id AS id, trades[i].price AS price,
         trades[i].qty AS qty, trades[i].quoteQty AS quoteQty, trades[i].time AS time,
         trades[i].isBuyerMaker AS isBuyerMaker, trades[i].isBestMatch AS isBestMatch
  FROM (SELECT *, generate_subscripts(trades, 1) AS i FROM arr))"""

# Reference SQL: decoded wire trades.
DECODE_RESPONSES_SQL = "WITH " + DECODED_CTE + """
SELECT batch_id, symbol, pos, id, price, qty, quoteQty, time, isBuyerMaker, isBestMatch FROM dec
"""

# Reference SQL: the quarantine of unusable responses.
RESPONSE_REJECTS_SQL = "WITH " + ACCEPTED_RESPONSES_CTE + """
SELECT batch_id, symbol, status,
       CASE WHEN status IS NULL OR status <> 200 THEN 'http_status' ELSE 'bad_body' END AS reason
FROM acc WHERE NOT accepted
"""
