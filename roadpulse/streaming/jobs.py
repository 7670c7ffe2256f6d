"""Structured Streaming forms of the jobs.

Each builder takes a streaming DataFrame (from :mod:`roadpulse.sources.topics`
or any stream with the same columns) and returns the streaming result;
:func:`start` attaches a sink and a checkpoint.  The same operators also
accept batch DataFrames where Spark allows it.

Event time comes from the payload as epoch milliseconds and becomes a
``timestamp`` column for ``withWatermark`` and ``window``.  Spark advances
the watermark between micro-batches, so within one batch it may keep a row
that a record-at-a-time engine would have dropped; the batch replays in
:mod:`roadpulse.plans` give the record-exact answer.

State is kept in the checkpoint's state store; set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider for
large state.  Offsets and state are restored from the checkpoint on restart,
and the file sink commits each batch once, so a restarted query neither
loses nor repeats output.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.functions import avro, registers, sketches
from roadpulse.functions.timecols import HOUR_MS, MINUTE_MS, floor_div
from roadpulse.operators import enrichment, fleet, telemetry
from roadpulse.sinks import results
from roadpulse.sinks.tables import merge_new_rows, read_existing, upsert_by_key
from roadpulse.sources import messages

# The grouped-state functions below run in Python workers, which may not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(registers)


POSITION = ["kafka_partition", "kafka_offset"]


def with_event_time(df: DataFrame, ms_col: str, out: str = "event_ts") -> DataFrame:
    return df.withColumn(out, F.timestamp_millis(F.col(ms_col)))


def _bounds(window: str = "window") -> list[Column]:
    return [F.unix_millis(F.col(f"{window}.start")).alias("window_start"),
            F.unix_millis(F.col(f"{window}.end")).alias("window_end")]


def _timed(df: DataFrame, time_col: str, delay: str, position: Sequence[str]) -> DataFrame:
    """Set the watermark and, where the topic position's columns are named,
    drop the copies that a replay delivers within it."""
    timed = df.withWatermark(time_col, delay)
    return timed.dropDuplicatesWithinWatermark(list(position)) if position else timed


# ---------------------------------------------------------------- telemetry

def speed_stats_stream(readings: DataFrame, key: str = "vehicle_id", ts_ms: str = "ts_ms",
                       size: str = "1 minute", delay: str = "5 seconds",
                       position: Sequence[str] = ()) -> DataFrame:
    """Per key and tumbling window, mean speed and count; each window is
    emitted once, when the watermark passes its end (append mode)."""
    r = _timed(with_event_time(readings, ts_ms), "event_ts", delay, position)
    agg = (r.groupBy(F.col(key), F.window("event_ts", size))
           .agg(F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("reading_count")))
    return agg.select(key, *_bounds(), "avg_speed", "reading_count")


def overspeed_stats_stream(readings: DataFrame, threshold: float = telemetry.OVERSPEED_KMH,
                           size: str = "1 minute", delay: str = "5 seconds",
                       position: Sequence[str] = ()) -> DataFrame:
    """Mean and count of over-speed readings per vehicle and window.

    Every reading moves the watermark, so the filter is folded into the
    aggregate (a filter before ``withWatermark`` would stop slow readings
    from closing windows); windows without an over-speed are dropped.

    Where the topic position's columns are named, copies that a replay
    delivers are dropped.  A position is known until its window closes, so a
    reading behind the watermark still counts while its window is open."""
    r = with_event_time(readings, "ts_ms").withWatermark("event_ts", delay)
    r = r.withColumn("window", F.window("event_ts", size)).drop("event_ts")
    if position:
        r = r.dropDuplicates([*position, "window"])
    over = fleet.above("speed", threshold)
    agg = (r.groupBy("vehicle_id", "window")
           .agg(F.avg(F.when(over, F.col("speed"))).alias("avg_speed"),
                F.count_if(over).alias("reading_count")))
    return agg.where(F.col("reading_count") > 0).select(
        "vehicle_id", *_bounds(), "avg_speed", "reading_count")


def overspeed_results_stream(frames: DataFrame, threshold: float = telemetry.OVERSPEED_KMH,
                             delay: str = "5 seconds") -> DataFrame:
    """The over-speed job from the raw topic to its published rows: bare
    Avro frames are decoded (an undecodable frame fails the query), the
    per-vehicle minute statistics of over-speed readings are computed, and
    each row becomes a JSON object keyed by vehicle id.  Frames that a replay
    repeats count once.  Started into the file sink with a checkpoint, each
    row is written exactly once."""
    stats = overspeed_stats_stream(decoded_frames(frames), threshold, delay=delay, position=POSITION)
    return results.row_json(stats, "vehicle_id")


# ---------------------------------------------------------------- cars

def car_means_arrival_stream(cars: DataFrame, arrival: str = "kafka_ts",
                             size: str = "10 seconds", delay: str = "1 hour",
                             position: Sequence[str] = ()) -> DataFrame:
    """Mean speed per car and window of arrival time (processing-time job,
    replayable because the arrival time is a column).  ``delay`` is how far one
    topic partition may be read behind another without losing messages."""
    r = _timed(cars, arrival, delay, position)
    agg = r.groupBy("car_id", F.window(arrival, size)).agg(F.avg("speed").alias("avg_speed"))
    return agg.select("car_id", *_bounds(), "avg_speed")


LIVE_MEANS = "car_id string, window_start long, window_end long, avg_speed double"
LIVE_STATE = "start long, total double, readings long, partitions array<int>, offsets array<long>"


def _live_means_fn(size_ms: int, remember_ms: int) -> Callable:
    def means(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        start, total, readings, partitions, offsets = state.get if state.exists else (0, 0.0, 0, [], [])
        last = dict(zip(partitions, offsets))
        if readings and start + size_ms <= now:
            yield pd.DataFrame([(key[0], start, start + size_ms, total / readings)],
                               columns=["car_id", "window_start", "window_end", "avg_speed"])
            readings = 0
        new = [pdf for pdf in batches if len(pdf)]
        if new:
            rows = pd.concat(new).drop_duplicates(POSITION)
            # A topic partition is read in order, so what lies behind is a copy.
            rows = rows[rows["kafka_offset"] > rows["kafka_partition"].map(last).fillna(-1)]
            last |= rows.groupby("kafka_partition")["kafka_offset"].max().to_dict()
            if len(rows):
                if not readings:
                    start, total = now - now % size_ms, 0.0
                total, readings = total + float(rows["speed"].sum(skipna=False)), readings + len(rows)
        elif not readings and state.hasTimedOut and start + size_ms + remember_ms <= now:
            state.remove()
            return
        state.update((start, total, readings, [int(p) for p in last], [int(o) for o in last.values()]))
        state.setTimeoutDuration(start + size_ms - now if readings else max(1, start + size_ms + remember_ms - now))
    return means


def car_means_live_stream(cars: DataFrame, size_ms: int = 10_000, remember_ms: int = HOUR_MS) -> DataFrame:
    """Mean speed per car and window of the clock at which the job reads a message.

    A timer closes each window, so its row comes out without a later message, within
    one trigger of the window's end.  A message that comes late, because its topic
    partition lags, counts in the window in which it is read; none is lost.  Spark
    stores the time of each micro-batch, so one that runs again gives the same rows.

    ``cars`` has the topic position.  A position counts once: a car's last offsets
    are known until ``remember_ms`` after its last window."""
    return (cars.select("car_id", "speed", *POSITION).groupBy("car_id")
            .applyInPandasWithState(_live_means_fn(size_ms, remember_ms), LIVE_MEANS, LIVE_STATE,
                                    "append", GroupStateTimeout.ProcessingTimeTimeout))


def car_speed_results_stream(topic: DataFrame, size_ms: int = 10_000) -> DataFrame:
    """The live mean-speed job from the car topic to its rows.  A malformed message or
    an unknown field fails the query.  Start it with a trigger of about a second."""
    return car_means_live_stream(messages.parse_cars(topic.select(*POSITION, "value")), size_ms)


def car_window_stream(cars: DataFrame, size: str = "5 minutes", delay: str = "5 seconds",
                      violations_only: bool = False,
                      limit: float = fleet.SPEED_LIMIT_KMH,
                      position: Sequence[str] = ()) -> DataFrame:
    """Five-minute means (or sums of violating speeds) per car on event time."""
    r = _timed(with_event_time(cars, "ts_ms"), "event_ts", delay, position)
    grouped = r.groupBy("car_id", F.window("event_ts", size))
    if violations_only:
        over = fleet.above("speed", limit)
        agg = grouped.agg(F.sum(F.when(over, F.col("speed"))).alias("speed_sum"),
                          F.count_if(over).alias("_n"))
        return agg.where(F.col("_n") > 0).select("car_id", *_bounds(), "speed_sum")
    agg = grouped.agg(F.avg("speed").alias("avg_speed"))
    return agg.select("car_id", *_bounds(), "avg_speed")


def temperature_alert_stream(cars: DataFrame) -> DataFrame:
    """One alert per overheated reading, as it arrives (stateless)."""
    return (fleet.temperature_alerts(fleet.overheated(cars))
            .select("kafka_partition", "kafka_offset", "car_id", "message"))


# ---------------------------------------------------------------- visitors

DENSE_OUT = "product_id string, window_start long, window_end long, uv long"
DENSE_STATE = "done long, minutes array<long>, users array<binary>"


def _dense_fn(n: int, slide_ms: int) -> Callable:
    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        passed = state.getCurrentWatermarkMs()
        closed = passed // slide_ms - n  # the last window that has closed, by its first minute
        done, minutes, users = state.get if state.exists else (closed, [], [])
        held = {m: np.frombuffer(zlib.decompress(u), np.uint8) for m, u in zip(minutes, users)}
        out = []
        for s in sorted({s for m in held for s in range(max(m - n, done) + 1, min(m, closed) + 1)}):
            union = np.maximum.reduce([u for m, u in held.items() if s <= m < s + n])
            out.append((key[0], s * slide_ms, (s + n) * slide_ms, registers.estimate(union)))
        held = {m: u for m, u in held.items() if m > closed}
        for pdf in batches:
            for m, hashes in pdf.groupby("minute")["user"]:
                if m > closed:  # a late event still counts where its windows are open
                    held[m] = held[m].copy() if m in held else np.zeros(registers.PLACES, np.uint8)
                    registers.add(held[m], hashes.to_numpy())
        if held:
            state.update((max(done, closed), [int(m) for m in held], [zlib.compress(u.tobytes(), 1) for u in held.values()]))
            wake = (max(min(held) - n, closed) + 1 + n) * slide_ms
            state.setTimeoutTimestamp(max(wake - 1, passed + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["product_id", "window_start", "window_end", "uv"])
    return count


def sliding_uv_stream(events: DataFrame, user: str = "user_id", product: str = "product_id",
                      ts_ms: str = "ts_ms", delay: str = "30 seconds", window_ms: int = HOUR_MS,
                      slide_ms: int = MINUTE_MS) -> DataFrame:
    """Estimated distinct users per product for one-hour windows sliding by a minute;
    each window is emitted once, when the watermark passes its end.

    State holds one set of registers per product and minute, and an event goes into
    its minute only.  A window is the union of its minutes, made when it closes.  An
    event behind the watermark is left out of the windows that have closed.  Copies of
    an event change nothing."""
    # Spark drops what lies behind the watermark, so an event's time is that of its last
    # window's end, and the delay is longer by as much.
    kept = events.where(F.col(user).isNotNull() & F.col(product).isNotNull())
    r = (kept.withColumn("open_until", F.timestamp_millis(F.col(ts_ms) + F.lit(window_ms)))
         .withWatermark("open_until", f"{delay} {window_ms} milliseconds"))
    return (r.select(F.col(product).alias("product_id"), floor_div(ts_ms, slide_ms).alias("minute"),
                     F.xxhash64(user).alias("user"), "open_until").groupBy("product_id")
            .applyInPandasWithState(_dense_fn(window_ms // slide_ms, slide_ms), DENSE_OUT, DENSE_STATE,
                                    "append", GroupStateTimeout.EventTimeTimeout))


def product_uv_results_stream(topic: DataFrame, delay: str = "30 seconds") -> DataFrame:
    """The dense unique-visitor job from behaviour messages to its text lines.

    Messages that cannot be parsed are left out; :func:`behavior_rejects_stream` has them."""
    accepted, _ = messages.split_behavior(topic.select(*POSITION, "value"))
    return results.uv_text(sliding_uv_stream(accepted, delay=delay))


def behavior_rejects_stream(topic: DataFrame) -> DataFrame:
    """The behaviour messages that cannot be parsed, with their topic position."""
    return messages.split_behavior(topic.select(*POSITION, "value"))[1]


def minute_sketch_stream(events: DataFrame, user: str = "user_id", product: str = "product_id",
                         ts_ms: str = "ts_ms", delay: str = "10 seconds") -> DataFrame:
    """One sketch per product and minute, emitted when the minute closes."""
    r = with_event_time(events.where(F.col(user).isNotNull() & F.col(product).isNotNull()), ts_ms)
    r = r.withWatermark("event_ts", delay)
    return (r.groupBy(F.col(product).alias("product_id"), F.window("event_ts", "1 minute"))
            .agg(sketches.sketch_of(user).alias("sketch")))


def trailing_uv_stream(events: DataFrame, user: str = "user_id", product: str = "product_id",
                       ts_ms: str = "ts_ms", delay: str = "10 seconds") -> DataFrame:
    """Trailing-hour estimates for every product minute with events.

    Two chained append-mode aggregations: minute sketches, then hourly
    windows sliding by a minute over the minute panes (each pane is copied
    into 60 windows, not each event).  Only windows whose last minute holds
    a pane are kept, and the watermark evicts panes after the hour."""
    panes = minute_sketch_stream(events, user, product, ts_ms, delay)
    pane_time = F.window_time("window")
    hourly = (panes.select("product_id", pane_time.alias("pane_ts"), "sketch")
              .groupBy("product_id", F.window("pane_ts", "1 hour", "1 minute"))
              .agg(sketches.merge_of("sketch").alias("sketch"),
                   F.max("pane_ts").alias("last_pane")))
    last_minute = (F.unix_micros("last_pane") + 1) == F.unix_micros(F.col("window.end"))
    return hourly.where(last_minute).select(
        "product_id", *_bounds(), sketches.estimate("sketch").alias("uv_count"))


def observe_metrics(events: DataFrame, name: str, arrival: str, ts_ms: str,
                    distinct_of: str, uv_name: str) -> DataFrame:
    """Attach the delivery metrics of each micro-batch to a stream: those of the
    table report (count, distinct ``distinct_of``, median and 99th percentile
    latency), and mean and largest latency in ms.  They appear in
    ``StreamingQueryProgress.observedMetrics``."""
    latency = telemetry.latency_ms(arrival, ts_ms)
    return events.observe(name, *telemetry.delivery_measures(latency, distinct_of, uv_name),
                          F.avg(latency).alias("latency_avg_ms"),
                          F.max(latency).alias("latency_max_ms"))


# ---------------------------------------------------------------- stateful

REPEAT_OUT = "telemetry_id long, vehicle_id string, ts_ms long, speed double"
REPEAT_STATE = "recent array<long>, held_ts array<long>, held_id array<long>, held_speed array<double>"


def _repeat_fn(n: int, within_ms: int) -> Callable:
    def flag(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        recent, *columns = map(list, state.get) if state.exists else ([], [], [], [])
        passed = state.getCurrentWatermarkMs()
        held = list(zip(*columns))
        for pdf in batches:
            new = pdf[pdf["ts_ms"] >= passed]
            held += zip(new["ts_ms"].tolist(), new["telemetry_id"].tolist(), new["speed"].tolist())
        held.sort(key=lambda reading: reading[:2])
        out = []
        while held and held[0][0] < passed:  # nothing older can follow
            ts, telemetry_id, speed = held.pop(0)
            if n < 2 or (len(recent) == n - 1 and ts - recent[0] < within_ms):
                out.append((telemetry_id, key[0], ts, speed))
            recent = [*recent, ts][-(n - 1):] if n > 1 else []
        # Keep the state only as long as a later reading could pair with it.
        wake = held[0][0] + 1 if held else recent[-1] + within_ms if recent else passed
        if wake > passed:
            state.update((recent, [h[0] for h in held], [h[1] for h in held], [h[2] for h in held]))
            state.setTimeoutTimestamp(wake)
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["telemetry_id", "vehicle_id", "ts_ms", "speed"])
    return flag


def repeated_overspeed_stream(readings: DataFrame, n: int = 2, within_ms: int = 60_000,
                              delay: str = "5 seconds", position: Sequence[str] = (),
                              threshold: float = telemetry.OVERSPEED_KMH) -> DataFrame:
    """Over-speed readings that are at least the ``n``-th of their vehicle
    within ``within_ms``, in order of ``(ts_ms, telemetry_id)``.

    A reading is held until the watermark has passed it, so readings that
    arrive out of order count as in the batch query.  Each is emitted once; a
    reading behind the watermark on arrival is dropped.  A vehicle's state is
    its held readings and ``n - 1`` times, and goes when the watermark passes
    ``within_ms`` after its last reading."""
    r = _timed(with_event_time(readings, "ts_ms"), "event_ts", delay, position)
    # Slower readings move the watermark too.  A condition on the event time
    # stays behind it in the plan.
    r = r.where(F.when(F.col("event_ts").isNotNull(), fleet.above("speed", threshold)))
    return (r.select("telemetry_id", "vehicle_id", "ts_ms", "speed", "event_ts")
            .groupBy("vehicle_id")
            .applyInPandasWithState(_repeat_fn(n, within_ms), REPEAT_OUT, REPEAT_STATE,
                                    "append", GroupStateTimeout.EventTimeTimeout))


# ---------------------------------------------------------------- enrichment

CHANGE_COLUMNS = ["change_id", "vehicle_id", "updated_ms", "model", "owner"]
CHANGE_LOG = ("change_id long, vehicle_id string, updated_ms long, model string, "
              "owner string")


def changes_and_readings(changes: DataFrame, readings: DataFrame) -> DataFrame:
    """One stream of dimension changes and readings, told apart by ``kind``,
    so that a micro-batch holds both in arrival order."""
    return (changes.select(*CHANGE_COLUMNS).withColumn("kind", F.lit("change"))
            .unionByName(readings.withColumn("kind", F.lit("reading")),
                         allowMissingColumns=True))


def enrich_as_of_batches(spark: SparkSession, changes_path: str, enriched_path: str,
                         reading_key: str = "telemetry_id",
                         reading_columns: tuple[str, ...] = ("telemetry_id", "vehicle_id",
                                                             "ts_ms", "speed")
                         ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function over :func:`changes_and_readings`.

    Each micro-batch first merges its changes into the change-log table
    (keyed by ``change_id``), then attaches to each reading the model and
    owner current at its event time, looked up in the updated log, and
    merges the result into the enriched table keyed by ``reading_key``.  A
    change therefore applies to the readings of the same time in its batch,
    and a re-run batch adds nothing.  A change that arrives after a reading
    it would have applied to does not revise that reading."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where(F.col("kind") == "change").select(*CHANGE_COLUMNS)
        merge_new_rows(spark, changes, changes_path, ["change_id"])
        log = read_existing(spark, changes_path, spark.createDataFrame([], CHANGE_LOG).schema)
        readings = batch.where(F.col("kind") == "reading").select(*reading_columns)
        merge_new_rows(spark, enrichment.enrich_as_of(readings, log), enriched_path, [reading_key])
    return handle


def current_state_batches(spark: SparkSession, path: str, key: str = "vehicle_id",
                          seq: str = "change_id") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each micro-batch of dimension
    changes into the current-state table at ``path``: one row per ``key``,
    the change with the largest ``seq`` winning, nulls included.  A batch reads
    and writes only the buckets of its keys (:func:`roadpulse.sinks.tables.upsert_by_key`),
    and one that runs again leaves the content as it was."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(spark, batch.select(*CHANGE_COLUMNS), path, key, seq)
    return handle


def current_car_batches(spark: SparkSession, path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function over the car topic that keeps every car's newest message
    in the table at ``path``: the largest event time and, among equal ones, the last arrival.
    A malformed message fails the query; one without a car id gives no row."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        arrival = ["kafka_ts", *POSITION]
        cars = messages.parse_cars(batch.select(*arrival, "value")).where(F.col("car_id").isNotNull())
        upsert_by_key(spark, cars.select("car_id", *fleet.STATE_COLUMNS, *arrival), path, "car_id", ["ts_ms", *arrival])
    return handle


# ---------------------------------------------------------------- ingest

def ingest_behavior_batches(spark: SparkSession, events_path: str,
                            quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that splits each micro-batch of behaviour
    messages into accepted events and quarantined messages, and merges both
    into tables keyed by topic position (a replayed batch adds nothing)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = messages.split_behavior(batch)
        keys = ["kafka_partition", "kafka_offset"]
        merge_new_rows(spark, accepted.select(*keys, "user_id", "product_id", "ts_ms",
                                              "event_type"), events_path, keys)
        merge_new_rows(spark, rejected.select(*keys, "value"), quarantine_path, keys)
    return handle


def ingest_batches(spark: SparkSession, parse: Callable[[DataFrame], DataFrame],
                   path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that parses each micro-batch of topic
    messages with ``parse`` (which fails the query on a bad message) and
    merges the rows into the table at ``path`` keyed by topic position, so
    copies and re-run batches add nothing."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_new_rows(spark, parse(batch.select(*POSITION, "value")), path, POSITION)
    return handle


def decoded_frames(frames: DataFrame) -> DataFrame:
    """Telemetry rows of bare Avro frames, with their topic position."""
    return (frames.select(*POSITION, avro.decode_telemetry("value").alias("t"))
            .select(*POSITION, "t.*"))


def ingest_click_batches(spark: SparkSession, path: str) -> Callable[[DataFrame, int], None]:
    """Clicks from UTF-8 JSON messages into the clicks table."""
    return ingest_batches(spark, messages.parse_clicks, path)


def ingest_car_batches(spark: SparkSession, path: str) -> Callable[[DataFrame, int], None]:
    """Car readings from JSON messages into the car readings table."""
    return ingest_batches(spark, messages.parse_cars, path)


def ingest_telemetry_batches(spark: SparkSession, path: str) -> Callable[[DataFrame, int], None]:
    """Telemetry rows from bare Avro frames into the telemetry table."""
    return ingest_batches(spark, decoded_frames, path)


def start(result: DataFrame, path: str | None, checkpoint: str, output_mode: str = "append",
          fmt: str = "parquet", trigger: dict | None = None,
          query_name: str | None = None, options: Mapping[str, str] | None = None) -> StreamingQuery:
    """Start ``result`` into a sink with a checkpoint.  ``options`` are the sink's own,
    such as ``kafka.bootstrap.servers`` and ``topic``; sinks other than files take no path."""
    writer = (result.writeStream.outputMode(output_mode).format(fmt).options(**(options or {}))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if path is None or fmt in ("memory", "console"):
        return writer.start()
    return writer.start(path)


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
