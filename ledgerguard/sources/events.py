"""The JSON event feed read by the online scorer.

Each event is a UTF-8 JSON object with six fields: ``transaction_id``,
``account_id``, ``recipient_id``, ``amount``, ``timestamp`` and
``transaction_type``; the fraud label is never sent.

Decoding tells JSON kinds apart without Python: the payload is parsed once per
target type (text, number, boolean, object, array).  ``from_json`` keeps the
fields that convert and nulls the rest, so, for example, a field is a JSON
number when its numeric parse succeeds and its text is not a quoted special
value.  Validation then picks the first failing rule per message.

Every field that does not convert costs an exception, several for each message,
so messages of the plain form that producers send are parsed once, as text:
their form alone tells the kinds of their fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.operators.split import write_time_ordered
from ledgerguard.session import stream_path, table_path

TEXT_FIELDS = ("transaction_id", "account_id", "recipient_id", "transaction_type")
EVENT_FIELDS = ("transaction_id", "account_id", "recipient_id", "amount", "timestamp", "transaction_type")
MOST_PARTITIONS = 1 << 16
FEED_SCHEMA = "offset_id long, topic_partition int, ingest_time timestamp, message_key string, payload string"

# ISO 8601 date-time: date, 'T' or space, hours and minutes, optional seconds
# and fraction, optional zone.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
# Text of a decimal number, as accepted for amounts and Unix seconds.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Unix seconds that a timestamp can hold, in microseconds of 64 bits.
MOST_SECONDS = 9.2e12
# A message as producers send it: a flat object whose amount is a finite number and whose other fields, all of longer
# names, are texts without escapes.
PLAIN_MESSAGE = (
    r'\A\{(?:"(?:amount": ?-?(?:0|[1-9]\d{0,16}+)(?:\.\d{1,20}+)?(?:[eE][+-]?\d{1,2}+)?'
    r'|[a-z_]{7,}+": ?"[^"\\]*+")(?:, ?|\}\z))++(?<=\})'
)
# Control characters and broken UTF-8 (read as U+FFFD) may break a parse.  One pattern for both checks is six times as slow.
UNSAFE_TEXT = r"[\x00-\x1F\uFFFD]"
# How the text parse renders special numeric values given as JSON strings.
_SPECIAL_TEXT = ("NaN", "Infinity", "-Infinity", "+Infinity", "INF", "-INF", "+INF")


def _iso_text(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' plus '.ffffff' only when the fraction is nonzero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.when(frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def _number_text(x: Column) -> Column:
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(x.cast("string"))
    )


def encode_payload(
    id_col: str = "transaction_id",
    account: str = "account_id",
    recipient: str = "recipient_id",
    amount: str = "amount",
    ts: str = "timestamp",
    tx_type: str = "transaction_type",
) -> Column:
    """The JSON event of a transaction: text kept as is, NaN as the bare token NaN."""
    rest = F.to_json(
        F.struct(
            F.col(id_col).cast("string").alias("transaction_id"),
            F.col(account).alias("account_id"),
            F.col(recipient).alias("recipient_id"),
            _iso_text(F.col(ts)).alias("timestamp"),
            F.col(tx_type).alias("transaction_type"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.concat(F.lit('{"amount":'), _number_text(F.col(amount)), F.lit(","), F.substring(rest, 2, 1 << 30))


def encode_events(transactions: DataFrame) -> DataFrame:
    """One row per transaction: its id and JSON payload."""
    return transactions.select("transaction_id", encode_payload().alias("payload"))


def publish_events(
    transactions: DataFrame,
    path: str | None = None,
    kafka_servers: str | None = None,
    topic: str = "transactions",
) -> None:
    """Backfill the feed with every transaction, keyed by sender, each sender's in (time, id) order.

    To Kafka when servers are given (needs the Kafka connector on the
    classpath), otherwise as JSON lines ``{key, value, timestamp}`` whose files,
    read in name order, are in time order.
    """
    events = transactions.select(
        F.col("account_id").alias("key"),
        encode_payload().alias("value"),
        "timestamp",
        "transaction_id",
    )
    if kafka_servers:
        (
            events.repartition("key")
            .sortWithinPartitions("timestamp", "transaction_id")
            .select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
        return
    if path is None:
        raise ValueError("give a folder or Kafka servers to publish to")
    write_time_ordered(events, path, "timestamp", "transaction_id", fmt="json")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("key string, value string, timestamp timestamp, transaction_id long").json(path)


END_OF_MESSAGE = "end of message"


def _parse(payload: Column, dtype: str) -> Column:
    schema = "struct<" + ", ".join(f"`{f}`: {dtype}" for f in EVENT_FIELDS) + ">"
    return F.from_json(payload, schema)


def decode_columns(payload: Column) -> dict[str, Column]:
    """Helper columns describing any payload: object or not, and each field's kind."""
    return {
        # Inside a list with a known end, text after the object breaks the parse or moves the end.
        "_obj": F.from_json(F.concat(F.lit("["), payload, F.lit(f',"{END_OF_MESSAGE}"]')), "array<string>", {"allowSingleQuotes": "false"}),
        "_s": _parse(payload, "string"),
        "_d": _parse(payload, "double"),
        "_b": _parse(payload, "boolean"),
        "_m": _parse(payload, "map<string,string>"),
        "_a": _parse(payload, "array<string>"),
    }


def is_plain(payload: Column) -> Column:
    """Whether the text parse alone tells everything about a message."""
    return F.coalesce(payload.rlike(PLAIN_MESSAGE) & ~payload.rlike(UNSAFE_TEXT), F.lit(False))


def _with_kinds(df: DataFrame, payload: str) -> DataFrame:
    """Add the helper columns; a plain message gets them from its text parse alone."""
    kinds = decode_columns(F.col(payload))
    # As a generated row the parsed columns are computed once; a filter on plain columns would be moved
    # below them, to before the messages are spread over the cores, and parse again for every mention.
    add = lambda rows, columns: rows.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
    text = add(df, {"_plain": is_plain(F.col(payload)), "_s": kinds.pop("_s")})
    numbers = F.struct(*[(F.col("_s.amount") if f == "amount" else F.lit(None)).cast("double").alias(f) for f in EVENT_FIELDS])
    known = {"_obj": F.array(F.col(payload), F.lit(END_OF_MESSAGE)), "_d": numbers}
    return add(text, {name: F.when(~F.col("_plain"), c).otherwise(known.get(name, F.lit(None))) for name, c in kinds.items()}).drop("_plain")


def _is_number(f: str) -> Column:
    s, d = F.col(f"_s.{f}"), F.col(f"_d.{f}")
    return d.isNotNull() & ~s.isin(*_SPECIAL_TEXT)


def _is_string(f: str) -> Column:
    s = F.col(f"_s.{f}")
    return (
        s.isNotNull()
        & ~_is_number(f)
        & F.col(f"_b.{f}").isNull()
        & F.col(f"_m.{f}").isNull()
        & F.col(f"_a.{f}").isNull()
    )


def with_decoded(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add the typed fields of each message and its validation verdict.

    Typed fields (null unless the payload is an object holding the key with a
    value of the right kind): the four text fields, ``amount`` (a JSON number),
    ``event_time`` (an ISO 8601 date-time string, read as UTC).

    Validation: ``reason`` is 'malformed_json' (not a JSON object),
    'missing_field' (a key absent or null), 'bad_value' (a text field not a
    string; amount neither a number nor decimal text; timestamp neither an ISO
    date-time string nor Unix seconds as number or text), else null.  Valid
    messages also get ``valid_amount`` (numeric text parsed) and
    ``valid_time`` (Unix seconds converted).
    """
    out = _with_kinds(df, payload)
    whole = (F.size("_obj") == 2) & (F.try_element_at("_obj", F.lit(2)) == END_OF_MESSAGE)
    # An object sent as a JSON string parses to the same text, so the payload itself must open with the brace.
    is_obj = F.coalesce(whole & F.col(payload).rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    ts_text = F.col("_s.timestamp")
    iso_ok = _is_string("timestamp") & ts_text.rlike(ISO_DATETIME)
    iso_time = F.when(iso_ok, F.expr("try_cast(_s.timestamp AS TIMESTAMP)"))
    for f in TEXT_FIELDS:
        out = out.withColumn(f, F.when(is_obj & _is_string(f), F.col(f"_s.{f}")))
    out = out.withColumn("amount", F.when(is_obj & _is_number("amount"), F.col("_d.amount")))
    out = out.withColumn("_iso", iso_time).withColumn("event_time", F.when(is_obj, F.col("_iso")))

    amount_text_ok = _is_string("amount") & F.col("_s.amount").rlike(DECIMAL_TEXT)
    seconds = (
        F.when(_is_number("timestamp"), F.col("_d.timestamp"))
        .when(_is_string("timestamp") & ts_text.rlike(DECIMAL_TEXT), F.expr("try_cast(trim(_s.timestamp) AS DOUBLE)"))
    )
    out = out.withColumn("_secs", seconds)
    secs = F.col("_secs")
    seconds_ok = secs.isNotNull() & ~F.isnan(secs) & (F.abs(secs) < F.lit(MOST_SECONDS))
    out = out.withColumn(
        "_time",
        F.when(F.col("_iso").isNotNull(), F.col("_iso")).when(
            seconds_ok, F.timestamp_micros(F.round(secs * F.lit(1e6)).cast("long"))
        ),
    )
    missing = F.lit(False)
    for f in EVENT_FIELDS:
        missing = missing | F.col(f"_s.{f}").isNull()
    bad = F.lit(False)
    for f in TEXT_FIELDS:
        bad = bad | ~_is_string(f)
    bad = bad | ~(_is_number("amount") | amount_text_ok) | F.col("_time").isNull()
    reason = (
        F.when(~is_obj, F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad, F.lit("bad_value"))
    )
    out = out.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())
    out = out.withColumn(
        "valid_amount",
        F.when(F.col("is_valid"), F.when(_is_number("amount"), F.col("_d.amount")).otherwise(
            F.expr("try_cast(trim(_s.amount) AS DOUBLE)")
        )),
    ).withColumn("valid_time", F.when(F.col("is_valid"), F.col("_time")))
    return out.drop("_obj", "_s", "_d", "_b", "_m", "_a", "_iso", "_secs", "_time")


def valid_events(feed: DataFrame) -> DataFrame:
    """Valid messages as typed events (amount parsed, time in UTC), in any order."""
    d = with_decoded(feed)
    return d.filter("is_valid").select(
        "offset_id",
        "ingest_time",
        "transaction_id",
        "account_id",
        "recipient_id",
        F.col("valid_amount").alias("amount"),
        F.col("valid_time").alias("timestamp"),
        "transaction_type",
    )


def read_feed(spark: SparkSession, folder: str, name: str = "payment_events", stream: bool = False, max_files: int | None = None) -> DataFrame:
    """Read the delivered feed table, one file or a folder of part files, as a batch or a stream from its earliest entry."""
    reader = (spark.readStream if stream else spark.read).schema(FEED_SCHEMA)
    if stream and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feed = reader.parquet(stream_path(folder, name) if stream else table_path(folder, name))
    return feed if stream else spread(feed)


def read_broker(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The feed as a stream from a Kafka topic (needs the connector on the classpath), in the feed table's columns.

    ``offset_id`` joins offset and partition, so it is unique and rises with each partition's messages.
    """
    messages = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return messages.option("startingOffsets", "earliest").load().select(
        (F.col("offset") * MOST_PARTITIONS + F.col("partition")).alias("offset_id"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("ingest_time"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer splits than the cluster has cores over all of them.

    Decoding JSON is CPU-bound; a feed stored as one small file would otherwise
    be parsed by one task.  Tables with enough splits are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
