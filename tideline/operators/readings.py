"""Sensor readings: parse, quarantine, tag, route and aggregate.

A reading travels as the text ``sensor_id, epoch_seconds, temperature`` in the
value of a topic record.  Everything here is a Spark SQL expression, so the
parse runs inside whole-stage code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tideline.functions.text import is_decimal, strip_control, utf8_text
from tideline.operators.ordered import running_rank

RECORD_ID = ["topic", "partition", "offset"]
#: Seconds since 1970 that timestamps of microseconds hold, and those of the years 1 to 9999.
_LAST_SECOND = (2**63 - 1) // 10**6
_YEAR_1, _YEAR_9999 = -62_135_596_800, 253_402_300_799
READING_COLUMNS = ["partition", "offset", "id", "ts", "temperature", "record_ts"]


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``text``, ``id``, ``ts``, ``temperature`` and ``reason`` to records.

    ``reason`` is null for a well-formed reading, else the first failing
    check: ``null`` (no value), ``fields`` (fewer than three comma-separated
    fields), ``id`` (empty sensor id), ``time`` (not a 64-bit integer),
    ``temperature`` (not a decimal number or NaN).  Extra fields are ignored.
    The trimmed fields come out of a one-row ``inline`` generator: Catalyst
    cannot push the filter on ``reason`` through it, so the value is decoded
    and split once per record instead of once per reference.
    """
    text = utf8_text("value")
    # At most four pieces: three fields and the ignored rest, so a long note
    # is never split further.
    parts = F.col("__pieces")
    fields = F.struct(
        F.size(parts).alias("__parts"),
        strip_control(F.get(parts, 0)).alias("id"),
        strip_control(F.get(parts, 1)).alias("__ts_txt"),
        strip_control(F.get(parts, 2)).alias("__t_txt"))
    staged = (records.withColumn("text", text)
              .withColumn("__pieces", F.split(F.col("text"), ",", 4))
              .select("*", F.inline(F.array(fields)))
              .drop("__pieces"))
    t_txt = F.col("__t_txt")
    # A trimmed text of an optionally signed integer casts; anything else
    # (decimals, exponents, overflow) gives null.
    ts = F.expr("try_cast(__ts_txt AS BIGINT)")
    temp = (F.when(t_txt.isin("NaN", "+NaN", "-NaN"), F.lit(float("nan")))
            .when(is_decimal(t_txt), F.expr("try_cast(__t_txt AS DOUBLE)")))
    staged = staged.withColumns({"ts": ts, "temperature": temp})
    reason = (F.when(F.col("value").isNull(), F.lit("null"))
              .when(F.col("__parts") < 3, F.lit("fields"))
              .when(F.col("id") == "", F.lit("id"))
              .when(F.col("ts").isNull(), F.lit("time"))
              .when(F.col("temperature").isNull(), F.lit("temperature")))
    return staged.withColumn("reason", reason).drop("__parts", "__ts_txt", "__t_txt")


def parse_readings(records: DataFrame, on_error: str = "drop",
                   distinct: bool = True, observation=None) -> DataFrame:
    """Typed readings of well-formed records.

    Columns: partition, offset, id, ts, temperature, record_ts (and topic,
    dropped unless needed by the caller through ``classify_records``).
    ``on_error="fail"`` raises on the first malformed record instead of
    dropping it.  With ``distinct`` redelivered copies of a record (equal
    topic, partition and offset) count once.  ``observation`` (an
    ``Observation`` or a name) collects ``rows`` and ``malformed`` (rows
    failing a check, copies included) for the run.
    """
    rows = classify_records(records)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"),
                            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("malformed"))
    if on_error == "fail":
        rows = rows.withColumn("__check", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed reading: "), F.col("reason")))))
        rows = rows.filter(F.col("__check").isNull()).drop("__check")
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    rows = rows.filter(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "id", "ts", "temperature",
        F.col("timestamp").alias("record_ts"))
    if distinct:
        # Copies of a record are exact copies, so whole-row distinct removes
        # them; unlike dropDuplicates it runs as a hash aggregate.
        rows = rows.distinct()
    return rows.drop("topic")


def quarantine(records: DataFrame) -> DataFrame:
    """Malformed records once each: partition, offset, value text, reason."""
    return (classify_records(records)
            .filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", F.col("text").alias("value"), "reason")
            .distinct()
            .drop("topic"))


def is_high(value: Column, threshold: float = 30.0) -> Column:
    """Strictly above ``threshold``; NaN is never high (Spark orders NaN last)."""
    return ~F.isnan(value) & (value > F.lit(threshold))


def tag_by_threshold(df: DataFrame, col: str = "temperature", threshold: float = 30.0,
                     name: str = "tag") -> DataFrame:
    """Tag rows ``high`` when strictly above ``threshold``, else ``low``."""
    return df.withColumn(name, F.when(is_high(F.col(col), threshold), F.lit("high"))
                         .otherwise(F.lit("low")))


def select_tags(df: DataFrame, *tags: str, col: str = "tag") -> DataFrame:
    """Keep the branches named by ``tags``; each row appears at most once."""
    return df.filter(F.col(col).isin(sorted(set(tags))))


def nan_min(value: Column) -> Column:
    """Lowest value, or NaN when any value is NaN.

    Spark sorts NaN above every number, so ``max`` is NaN exactly when some
    value is, and ``min`` alone would hide it.
    """
    return F.when(F.isnan(F.max(value)), F.lit(float("nan"))).otherwise(F.min(value))


def nan_min_over(value: Column, frame: WindowSpec) -> Column:
    """As ``nan_min``, over the rows of a window frame."""
    return F.when(F.isnan(F.max(value).over(frame)), F.lit(float("nan"))).otherwise(F.min(value).over(frame))


#: Seconds in the units that window lengths are given in.
_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
#: Panes whose windows one task folds for a key, and the most panes of a window folded that way.
_PANE_BUCKET, _MOST_PANES = 1 << 14, 60


def _pane_count(size: str, slide: str) -> tuple[int, int] | None:
    """Panes per window and seconds per pane, for windows that are a few whole panes."""
    lengths = []
    for text in (size, slide):
        number, _, unit = text.strip().partition(" ")
        if not number.isdigit() or unit.strip().lower().removesuffix("s") not in _UNITS:
            return None
        lengths.append(int(number) * _UNITS[unit.strip().lower().removesuffix("s")])
    if not lengths[1] or lengths[0] % lengths[1] or not 1 <= lengths[0] // lengths[1] <= _MOST_PANES:
        return None
    return lengths[0] // lengths[1], lengths[1]


def sliding_min(df: DataFrame, key: str, value: str, time: Column | str,
                size: str, slide: str) -> DataFrame:
    """Lowest ``value`` per ``key`` and sliding window over ``time``.

    Windows are ``[start, start + size)`` for every multiple of ``slide``; a
    row lands in ``size / slide`` of them.  Works on batch and streaming
    frames alike.  A batch is first reduced to panes (see ``pane_min``), so that
    rows are not shuffled once per window; streams, and windows that are not a
    few whole panes, have each row expanded into its windows.
    """
    if not df.isStreaming and _pane_count(size, slide):
        return windows_from_panes(pane_min(df, key, value, time, slide), key, size, slide)
    return _expanded_min(df, key, value, time, size, slide)


def _expanded_min(df: DataFrame, key: str, value: str, time: Column | str, size: str, slide: str) -> DataFrame:
    t = F.col(time) if isinstance(time, str) else time
    w = F.window(t, size, slide)
    return (df.groupBy(w.alias("w"), F.col(key))
              .agg(nan_min(F.col(value)).alias("min_temperature"))
              .select(F.col(key), F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "min_temperature"))


def pane_min(df: DataFrame, key: str, value: str, time: Column | str,
             slide: str) -> DataFrame:
    """Lowest ``value`` per ``key`` and tumbling pane of length ``slide``.

    Sliding windows whose size is a multiple of their slide are unions of
    such panes, so a stream can keep one state entry per pane (instead of
    one per window a row falls in) and fold panes into windows on read.
    """
    t = F.col(time) if isinstance(time, str) else time
    return (df.groupBy(F.window(t, slide).alias("p"), F.col(key))
              .agg(nan_min(F.col(value)).alias("min_temperature"))
              .select(F.col(key), F.col("p.start").alias("pane_start"), "min_temperature"))


def windows_from_panes(panes: DataFrame, key: str, size: str, slide: str) -> DataFrame:
    """Sliding-window minima folded from pane minima (see ``pane_min``).

    A pane starting at ``p`` lies wholly inside exactly the windows starting
    ``p - size + slide`` .. ``p``.  Panes are put in order per key and stretch of
    time, and each gives the windows in which it is the first, with the lowest
    value of the panes that follow it there.  So only panes are shuffled and
    sorted, never the many more windows.
    """
    counted = _pane_count(size, slide)
    if panes.isStreaming or not counted:
        return _expanded_min(panes, key, "min_temperature", "pane_start", size, slide)
    count, seconds = counted
    pane, bucket = F.col("__pane"), F.col("__bucket")
    # A stretch also needs the panes after its end that its last windows reach.
    stretches = F.array_distinct(F.array(*[F.floor((pane - k) / F.lit(_PANE_BUCKET)) for k in (0, count - 1)]))
    rows = (panes.filter(F.col("pane_start").isNotNull())
            .select(key, "min_temperature", F.floor(F.unix_seconds("pane_start") / F.lit(seconds)).alias("__pane"))
            .select("*", F.explode(stretches).alias("__bucket")))
    order = Window.partitionBy(key, "__bucket").orderBy("__pane")
    # The k-th frame holds the pane and the k after it.
    lows = [nan_min_over(F.col("min_temperature"), order.rangeBetween(0, k)) for k in range(count)]
    folded = rows.select(key, "__pane", "__bucket", F.lag("__pane").over(order).alias("__before"),
                         *[low.alias(f"__low{k}") for k, low in enumerate(lows)])
    windows = F.inline(F.array(*[F.struct((pane - k).alias("__start"), F.col(f"__low{count - 1 - k}").alias("min_temperature"))
                                 for k in range(count)]))
    start = F.col("__start")
    return (folded.select(key, "__before", "__bucket", windows)
            .filter((F.col("__before").isNull() | (start > F.col("__before"))) & (F.floor(start / F.lit(_PANE_BUCKET)) == bucket))
            .select(key, F.timestamp_seconds(start * seconds).alias("window_start"),
                    F.timestamp_seconds((start + count) * seconds).alias("window_end"), "min_temperature"))


def fold_runs(runs: DataFrame, keys: list[str], longest: int) -> DataFrame:
    """Runs of windows that overlap, as runs that don't.

    Windows start every second.  A row tells the lowest ``min_temperature`` and the
    numbers ``readings`` and ``late`` of each window that starts in seconds ``first``
    to ``last``, ``longest`` at most.  A reading is one such row, so readings are
    shuffled and sorted but never the many windows they lie in.
    """
    first, bucket = F.col("first"), F.col("__bucket")
    # Runs are cut where stretches of time meet, so that each stretch can be folded on its own.
    rows = (runs.withColumn("__bucket", F.explode(F.sequence(*[F.floor(F.col(c) / F.lit(_PANE_BUCKET)) for c in ("first", "last")])))
            .withColumns({"first": F.greatest("first", bucket * _PANE_BUCKET), "last": F.least("last", (bucket + 1) * _PANE_BUCKET - 1)})
            .repartition(*keys, "__bucket").groupBy(*keys, "__bucket", "first", "last")
            .agg(nan_min(F.col("min_temperature")).alias("min_temperature"), F.sum("readings").alias("readings"), F.sum("late").alias("late")))
    order = Window.partitionBy(*keys, "__bucket").orderBy("first")
    near = F.collect_list(F.struct("last", "min_temperature", "readings", "late")).over(order.rangeBetween(1 - longest, 0))
    after = F.lead("first").over(order)
    # From one start to the next, the windows change only where a run ends.
    ends = F.transform(F.filter("__near", lambda r: r["last"] >= first), lambda r: F.least(r["last"], F.col("__after") - 1))
    folded = (rows.select(*keys, "first", near.alias("__near"), after.alias("__after"))
              .filter(F.col("__after").isNull() | (F.col("__after") > first))
              .withColumn("__ends", F.array_sort(F.array_distinct(ends)))
              .select("*", F.posexplode("__ends").alias("__place", "last"))
              .withColumn("__over", F.filter("__near", lambda r: r["last"] >= F.col("last"))))
    lows = F.col("__over.min_temperature")
    return folded.select(
        *keys, F.when(F.col("__place") == 0, first).otherwise(F.get("__ends", F.col("__place") - 1) + 1).alias("first"), "last",
        F.when(F.isnan(F.array_max(lows)), F.lit(float("nan"))).otherwise(F.array_min(lows)).alias("min_temperature"),
        *[F.aggregate(F.col(f"__over.{c}"), F.lit(0).cast("long"), lambda a, b: a + b).alias(c) for c in ("readings", "late")])


def reading_time(ts: str = "ts") -> Column:
    """The reading time ``ts`` (epoch seconds) as a timestamp.

    Null beyond what a timestamp holds (about 290,000 years), so such readings
    lie in no window.
    """
    return F.timestamp_seconds(F.when(F.col(ts).between(-_LAST_SECOND, _LAST_SECOND), F.col(ts)))


def in_calendar(ts: str = "ts", margin: int = 0) -> Column:
    """Whether reading time ``ts`` lies ``margin`` seconds or more inside the years 1 to 9999."""
    return F.col(ts).between(_YEAR_1 + margin, _YEAR_9999 - margin)


def reading_day(ts: str = "ts") -> Column:
    """The UTC date of reading time ``ts``; null outside the years 1 to 9999, as for times in milliseconds."""
    return F.to_date(F.timestamp_seconds(F.when(in_calendar(ts), F.col(ts))))


def first_time_last_value(readings: DataFrame, key: str = "id", seq: str = "offset",
                          time: str = "ts", value: str = "temperature") -> DataFrame:
    """Per key: ``time`` of its first and ``value`` of its latest row by ``seq``.

    ``min_by`` / ``max_by`` are partial aggregates, so a hot key is combined
    on the map side before the shuffle.
    """
    return readings.groupBy(key).agg(
        F.min_by(time, seq).alias("first_ts"),
        F.max_by(value, seq).alias("last_temperature"),
        F.count(F.lit(1)).alias("readings"))


def rolling_per_record(readings: DataFrame, key: str = "id", seq: str = "offset",
                       time: str = "ts", bucket_span: int = 1 << 16) -> DataFrame:
    """For each reading: its key's first ``time`` and running count ``n``.

    Arrival order is ``seq`` within the key.  The work is split into buckets
    of ``bucket_span`` consecutive ``seq`` values, so a sensor holding a large
    share of the readings is spread over many tasks (see ``running_rank``).
    """
    ranked = running_rank(readings, keys=[key], order=[seq],
                          bucket=F.floor(F.col(seq) / F.lit(bucket_span)),
                          first={"first_ts": time})
    return ranked.select("partition", "offset", key, "first_ts", "temperature", "n")


def daily_profile(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day of the reading time (see ``reading_day``): count, NaN-aware min, highs."""
    day = reading_day("ts")
    return (readings.groupBy("id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 nan_min(F.col("temperature")).alias("min_temperature"),
                 F.count(F.when(is_high(F.col("temperature")), 1)).alias("high")))


def late_readings(readings: DataFrame, max_lag_seconds: int = 600) -> DataFrame:
    """Readings whose time lags the record's append time by over the limit."""
    lag = F.try_subtract(F.unix_seconds(F.col("record_ts")), F.col("ts"))
    return (readings.withColumn("lag_seconds", lag)
            .filter(F.col("lag_seconds") > F.lit(max_lag_seconds))
            .select("partition", "offset", "id", "ts", "record_ts", "lag_seconds"))


def reading_text(id_col: str = "id", ts: str = "ts", value: str = "temperature") -> Column:
    """``SensorReading(id,ts,temperature)`` with the JVM's double formatting."""
    return F.concat(F.lit("SensorReading("), F.col(id_col), F.lit(","),
                    F.col(ts).cast("string"), F.lit(","),
                    F.col(value).cast("string"), F.lit(")"))


def live_spans(readings: DataFrame, silence: str, bucket_span: int = 1 << 16) -> DataFrame:
    """Each sensor's stretches of readings, by offset, with no silence longer than ``silence``.

    Columns: id, partition, and offset and time of the first and the last reading.
    Readings are compared inside buckets of offsets, then the buckets' stretches.
    """
    bucket = F.floor(F.col("offset") / F.lit(bucket_span))
    points = readings.select("id", "partition", bucket.alias("bucket"), F.col("offset").alias("first_offset"), F.col("record_ts").alias("first_ts"),
                             F.col("offset").alias("last_offset"), F.col("record_ts").alias("last_ts"))
    return join_spans(join_spans(points, silence, "bucket").drop("bucket"), silence)


def join_spans(spans: DataFrame, silence: str, *within: str) -> DataFrame:
    """Neighbouring stretches of a sensor (see ``live_spans``) as one, unless a silence parts them."""
    keys = ["id", "partition", *within]
    order = Window.partitionBy(*keys).orderBy("first_offset", "last_offset")
    before = F.max(F.struct("last_offset", "last_ts")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    # a reading that falls into a stretch already known doesn't part it
    parted = (F.col("first_offset") > before["last_offset"]) & (F.col("first_ts") > before["last_ts"] + F.expr(f"INTERVAL {silence}"))
    return (spans.withColumn("parted", F.coalesce(parted, F.lit(True)).cast("int")).withColumn("span", F.sum("parted").over(order))
            .groupBy(*keys, "span")
            .agg(F.min("first_offset").alias("first_offset"), F.min_by("first_ts", "first_offset").alias("first_ts"),
                 F.max("last_offset").alias("last_offset"), F.max_by("last_ts", "last_offset").alias("last_ts")).drop("span"))


def outages(spans: DataFrame) -> DataFrame:
    """The silences between a sensor's stretches, with the reading that ended each."""
    silent_from = F.lag("last_ts").over(Window.partitionBy("id", "partition").orderBy("first_offset"))
    return (spans.select("partition", F.col("first_offset").alias("offset"), "id", silent_from.alias("silent_from"),
                         F.col("first_ts").alias("silent_to")).filter(F.col("silent_from").isNotNull()))


def threshold_crossings(readings: DataFrame, threshold: float = 30.0,
                        bucket_span: int = 1 << 16) -> DataFrame:
    """Per sensor: how often consecutive readings (by offset) cross ``threshold``.

    Steps are taken inside buckets of ``bucket_span`` offsets, so a sensor with
    a large share of the readings is spread over many tasks; the steps from one
    bucket to the next follow from each bucket's first and last reading.
    """
    high = is_high(F.col("temperature"), threshold).cast("int")
    rows = readings.select("id", "offset", high.alias("high"),
                           F.floor(F.col("offset") / F.lit(bucket_span)).alias("bucket"))
    step = F.col("high") - F.lag("high").over(Window.partitionBy("id", "bucket").orderBy("offset"))
    buckets = (rows.withColumn("step", step).groupBy("id", "bucket")
               .agg(F.count_if(F.col("step") == 1).alias("up"), F.count_if(F.col("step") == -1).alias("down"),
                    F.min_by("high", "offset").alias("first"), F.max_by("high", "offset").alias("last")))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("id").orderBy("bucket"))
    return (buckets.withColumn("step", between).groupBy("id")
            .agg((F.sum("up") + F.count_if(F.col("step") == 1)).alias("to_high"),
                 (F.sum("down") + F.count_if(F.col("step") == -1)).alias("to_low"))
            .withColumn("crossings", F.col("to_high") + F.col("to_low")))
