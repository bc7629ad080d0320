"""Excursion episodes reported while they go on: as they open, grow and end, or as their probe falls silent.

Readings land out of order, so the newest ones wait until the stream is an hour
past them.  Episodes are worked out from both settled
and waiting readings at once, and an episode is reported again whenever its
figures have changed.  A late reading may also move or split an episode; the
report of the one that is no more is then withdrawn.

``ExcursionReports`` does this for the landed readings of all reactors.
``ReactorState`` is the same rule for one reactor's readings in memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bioflow.functions.frames import newest_per_key
from bioflow.functions.rules import DROP_RULES, passes_drop_rules
from bioflow.operators.readings import EXCURSION_SPECS, excursion_runs
from bioflow.sources.schemas import SENSOR_READINGS
from bioflow.sources.store import read_or_empty

EPISODE_KEY = ["bioreactor_id", "parameter", "start_time"]
EPISODE_COLUMNS = [*EPISODE_KEY, "end_time", "reading_count", "peak_value", "peak_distance"]
EPISODES = T.StructType([T.StructField(name, kind) for name, kind in zip(
    [*EPISODE_COLUMNS, "closed"], [T.StringType(), T.StringType(), T.TimestampType(), T.TimestampType(), T.LongType(),
                                   T.DoubleType(), T.DoubleType(), T.BooleanType()])])
WAITING = T.StructType([SENSOR_READINGS[c] for c in (
    "reading_id", "bioreactor_id", "sensor_timestamp", *(parameter for parameter, _, _ in EXCURSION_SPECS), "ingested_at")])
LATENESS_MINUTES = 60


@dataclass(frozen=True)
class Episode:
    """A run of readings out of one parameter's specification; times are microseconds since the epoch."""

    parameter: str
    start: int
    end: int
    count: int
    peak: float
    distance: float
    closed: bool = False


def follow(running: dict[str, Episode], readings: Iterable[dict]) -> tuple[list[Episode], dict[str, Episode]]:
    """Episodes that ``readings``, in order of time, bring to an end, and those still running after them."""
    ended, running = [], dict(running)
    for r in readings:
        for parameter, low, high in EXCURSION_SPECS if r["valid"] else ():
            value, episode = r[parameter], running.get(parameter)
            distance = max(low - value, value - high)
            if distance <= 0:
                if episode:
                    ended.append(replace(running.pop(parameter), closed=True))
            elif episode is None:
                running[parameter] = Episode(parameter, r["at"], r["at"], 1, value, distance)
            else:
                farther = {"peak": value, "distance": distance} if distance > episode.distance else {}
                running[parameter] = replace(episode, end=r["at"], count=episode.count + 1, **farther)
    return ended, running


class ReactorState:
    """What one reactor's episodes depend on: the running ones, readings that wait, and what was last reported.

    ``settled`` is the time up to which readings are counted for good.
    """

    def __init__(self, saved: str | None = None):
        held = json.loads(saved) if saved else {"settled": 0, "report": 0, "running": [], "waiting": [], "reported": []}
        self.settled, self.report = held["settled"], held["report"]
        self.running = {e["parameter"]: Episode(**e) for e in held["running"]}
        self.waiting = {r["reading_id"]: r for r in held["waiting"]}
        self.reported = {(e["parameter"], e["start"]): Episode(**e) for e in held["reported"]}

    def saved(self) -> str:
        return json.dumps({
            "settled": self.settled, "report": self.report, "running": [asdict(e) for e in self.running.values()],
            "waiting": list(self.waiting.values()), "reported": [asdict(e) for e in self.reported.values()]})

    def add(self, readings: Iterable[dict]) -> None:
        """Keep new readings, of copies the one landed last; those before the settled time come too late."""
        for r in readings:
            held = self.waiting.get(r["reading_id"])
            if r["at"] >= self.settled and (held is None or held["landed"] <= r["landed"]):
                self.waiting[r["reading_id"]] = r

    def changes(self, watermark: int, silent_before: int) -> list[Episode]:
        """Settle readings older than ``watermark`` and return the episodes to report, withdrawn ones with count 0."""
        ordered = sorted(self.waiting.values(), key=lambda r: (r["at"], r["reading_id"]))
        final, self.running = follow(self.running, (r for r in ordered if r["at"] < watermark))
        self.settled = max(self.settled, watermark)
        self.waiting = {r["reading_id"]: r for r in ordered if r["at"] >= watermark}
        likely, still = follow(self.running, self.waiting.values())
        open_ones = [replace(e, closed=e.end < silent_before) for e in still.values()]
        now = {(e.parameter, e.start): e for e in (*final, *likely, *open_ones)}
        gone = [replace(e, count=0) for key, e in self.reported.items() if key not in now]
        changed = [e for key, e in now.items() if self.reported.get(key) != e]
        self.reported = {(e.parameter, e.start): e for e in (*likely, *open_ones)}
        return gone + changed

    def next_silence(self) -> int | None:
        """End of the earliest episode that is still reported as open."""
        return min((e.end for e in self.reported.values() if not e.closed), default=None)


def carried_on(running: DataFrame, valid: DataFrame) -> DataFrame:
    """Episodes of ``valid`` readings and those ``running`` before them, joined where one goes on in the other.

    ``still`` tells which run on after the last reading.  Readings are spread by
    reactor and hour, so a reactor with many of them does not end up in one task.
    """
    read = valid.select("bioreactor_id").distinct().withColumn("read", F.lit(True))
    before = running.join(read, "bioreactor_id", "left").select(
        *EPISODE_COLUMNS, F.col("read").isNull().alias("still"), F.lit(None).cast("timestamp").alias("begun"),
        F.lit(True).alias("earlier"))
    after = excursion_runs(valid).select(
        *EPISODE_COLUMNS, F.col("to_last").alias("still"), F.when(~F.col("from_first"), F.col("start_time")).alias("begun"),
        F.lit(False).alias("earlier"))
    # A reactor's first run has no ``begun`` of its own and meets the one that was running.
    return before.unionByName(after).groupBy("bioreactor_id", "parameter", "begun").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("reading_count").alias("reading_count"),
        F.max_by("peak_value", F.struct("peak_distance", "earlier")).alias("peak_value"),
        F.max("peak_distance").alias("peak_distance"), F.bool_or("still").alias("still")).drop("begun")


class ExcursionReports:
    """Appends reports on episodes to ``sink``, one micro-batch of landed readings after another.

    What a micro-batch leaves for the next one is kept below ``held`` in a folder
    with its number: the readings that wait, the episodes running before them,
    and reports that may still change.  A micro-batch run again after a failure
    may write its rows twice; all of them are equal and are taken once.
    """

    def __init__(self, sink: str, held: str, silence_minutes: float = 60.0, lateness_minutes: float = LATENESS_MINUTES):
        self.sink, self.held = sink, held
        self.silence, self.lateness = timedelta(minutes=silence_minutes), timedelta(minutes=lateness_minutes)
        self.counts = {"batches": 0, "input_rows": 0, "rows_dropped_by_watermark": 0}

    def append(self, landed: DataFrame, number: int) -> None:
        spark, time = landed.sparkSession, F.col("sensor_timestamp")
        before, after = f"{self.held}/{number - 1}", f"{self.held}/{number}"
        waiting = read_or_empty(spark, f"{before}/waiting", WAITING)
        running, reported = (read_or_empty(spark, f"{before}/{name}", EPISODES).distinct() for name in ("running", "reported"))
        # The newest reading always waits, so it tells how far the stream had come.
        known = waiting.agg(F.max(time)).first()[0]
        late = F.lit(False) if known is None else time < F.lit(known - self.lateness)
        rows, dropped, newest = landed.agg(F.count("*"), F.count_if(late), F.max(time)).first()
        for name, n in zip(self.counts, (1, rows, dropped)):
            self.counts[name] += n
        newest = max(filter(None, (known, newest)), default=None)
        if newest is None:
            return
        settled = time < F.lit(newest - self.lateness)
        readings = landed.where(~late).select(*WAITING.names).unionByName(waiting)
        newest_per_key(readings.where(~settled), ["reading_id"], [F.col("ingested_at").desc()]).write.mode("append").parquet(
            f"{after}/waiting")
        valid = _valid(readings.where(settled)).persist()
        final = carried_on(running, valid).persist()
        final.where("still").select(*EPISODE_COLUMNS, F.lit(False).alias("closed")).write.mode("append").parquet(
            f"{after}/running")
        likely = carried_on(final.where("still"), _valid(spark.read.schema(WAITING).parquet(f"{after}/waiting")))
        closed = ~F.col("still") | (F.col("end_time") < F.lit(newest - self.silence))
        likely.select(*EPISODE_COLUMNS, closed.alias("closed")).write.mode("append").parquet(f"{after}/reported")
        now = final.where("not still").select(*EPISODE_COLUMNS, F.lit(True).alias("closed")).unionByName(
            spark.read.schema(EPISODES).parquet(f"{after}/reported").distinct())
        gone = reported.join(now, EPISODE_KEY, "left_anti").withColumn("reading_count", F.lit(0).cast("bigint"))
        changed = now.join(reported, EPISODES.names, "left_anti")
        changed.unionByName(gone).drop("peak_distance").withColumn("report", F.lit(number).cast("bigint")).write.mode(
            "append").parquet(self.sink)
        final.unpersist()
        valid.unpersist()


def _valid(readings: DataFrame) -> DataFrame:
    """The newest copy of each reading, if it passes the drop rules."""
    return newest_per_key(readings, ["reading_id"], [F.col("ingested_at").desc()]).where(passes_drop_rules(DROP_RULES))


def current_excursions(reports: DataFrame) -> DataFrame:
    """The episodes as last reported, without withdrawn ones."""
    last = newest_per_key(reports, ["bioreactor_id", "parameter", "start_time"], [F.col("report").desc()])
    minutes = (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(6e7)
    return last.where("reading_count > 0").select(
        "bioreactor_id", "parameter", "start_time", "end_time", "reading_count", minutes.alias("duration_minutes"),
        "peak_value", "closed")
