"""Batch processing on a warehouse: staging, marts and checks per batch.

``refresh_marts`` applies one or more batches already in the raw tables
on top of what earlier batches left, exactly as applying them one at a
time in ascending date order would:

1. stage what the batches hold: events (deduplicated per batch), property
   winners, tree rows and item categories, each in the batch's own partition;
2. prove that no event id is staged by another batch, and record the event
   days of each batch in ``batch_days``;
3. recompute both daily facts for every day the old or new rows of those
   batches touch, from staged events of all batches, clear days left empty,
   and add new calendar days;
4. run the batch checks and raise if one fails.

``backfill`` gives every batch facts and checks of its own, in date order. It
reads the events of some days once for a group of batches, and works out from
the batch that each event came with what the facts were after every one.

Recomputation is bounded by the days a batch touches: a late event
rereads its day, never the history. ``batch_days`` tells which batches hold
events of those days; it has one row per batch and day, so what the
driver holds is bounded by the calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickmart import schemas
from clickmart.functions.columns import epoch_ms_to_utc, event_id
from clickmart.operators import marts, quality, staging
from clickmart.session import checkpoint_root
from clickmart.sources.tables import RawFeeds
from clickmart.sources.warehouse import Warehouse

RAW_TABLE_OF = {
    "visitor_events": "raw_events",
    "item_properties": "raw_item_properties",
    "category_tree": "raw_category_tree",
}


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def land_raw(wh: Warehouse, raw: RawFeeds) -> None:
    """Replace the raw partitions of every batch present in ``raw``."""
    with ThreadPoolExecutor(3) as pool:
        tables = ("raw_events", "raw_item_properties", "raw_category_tree")
        list(pool.map(wh.replace_partitions, tables, (raw.events, raw.item_properties, raw.category_tree)))


def replace_raw_batch(wh: Warehouse, table: str, ds, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of batch ``ds`` in one raw table.

    Dynamic partition overwrite leaves a partition alone when no row
    targets it, so a batch replaced by nothing is cleared explicitly.
    """
    ds = _as_date(ds)
    stamped = rows.withColumn("ingestion_date", F.lit(ds).cast("date"))
    if stamped.isEmpty():
        wh.replace_partitions(table, wh.empty(table), emptied=[ds])
    else:
        wh.replace_partitions(table, stamped)


def reload_batch(
    spark: SparkSession,
    wh: Warehouse,
    ds,
    events: DataFrame | None = None,
    properties: DataFrame | None = None,
    tree: DataFrame | None = None,
) -> list:
    """Replace an already processed batch's raw rows and refresh staging and
    marts as if the old rows had never arrived; returns the check rows."""
    for table, rows in (
        ("raw_events", events),
        ("raw_item_properties", properties),
        ("raw_category_tree", tree),
    ):
        if rows is not None:
            replace_raw_batch(wh, table, ds, rows)
    return refresh_marts(spark, wh, [ds])


def raw_batches(wh: Warehouse) -> list[dt.date]:
    """Batch dates present in any raw table, ascending (from the listing)."""
    found = set()
    for name in RAW_TABLE_OF.values():
        for part in wh.partitions(name):
            found.add(_as_date(part))
    return sorted(found)


def _batches_in(wh: Warehouse, table: str, batches: Iterable) -> list[dt.date]:
    """Those of the batches that have a partition in the table."""
    return sorted({_as_date(p) for p in wh.partitions(table)} & set(batches))


Days = dict[dt.date, dict[dt.date | None, int]]


def batch_days(wh: Warehouse) -> Days:
    """Event days of every staged batch, with the number of events."""
    days: Days = {}
    for r in wh.read("batch_days").collect():
        days.setdefault(r["ingestion_date"], {})[r["event_date"]] = r["staged_events"]
    return days


@dataclass
class Staged:
    """What staging some batches wrote: event days, and per batch the number
    of staged events, of those without a time, and of distinct raw keys."""

    days: Days
    events: dict[dt.date, int]
    without_time: dict[dt.date, int]
    expected: dict[dt.date, int]


def stage_batches(wh: Warehouse, batches: list[dt.date], properties: bool = True, skip_staged: bool = False) -> Staged:
    """Write everything that depends on the batches' raw rows alone; with
    ``skip_staged``, leave out events that other batches have staged."""
    with ThreadPoolExecutor(1) as pool:
        other = pool.submit(apply_property_batches, wh, batches) if properties else None
        staged = _stage_events(wh, batches, skip_staged)
        if other is not None:
            other.result()
    return staged


def _not_staged_elsewhere(wh: Warehouse, raw: DataFrame, batches: list[dt.date]) -> DataFrame:
    """Raw events without those that a batch other than ``batches`` has staged.
    Equal events have equal times, so only staged events of the same days count."""
    day = epoch_ms_to_utc("timestamp").cast("date")
    days = {r[0] for r in raw.select(day).distinct().collect()}  # bounded by the calendar
    others = [b for b, own in batch_days(wh).items() if b not in batches and days & own.keys()]
    if not others:
        return raw
    ids = _on_days(wh, others, days).select(F.col("event_id").alias("_staged"))
    return raw.join(ids, event_id() == F.col("_staged"), "left_anti")


def _stage_events(wh: Warehouse, batches: list[dt.date], skip_staged: bool = False) -> Staged:
    here = _batches_in(wh, "raw_events", batches)
    staged = Staged({b: {} for b in batches}, {}, {}, {})
    if not here:
        return staged
    raw = wh.read("raw_events", here)
    if skip_staged:
        raw = _not_staged_elsewhere(wh, raw, here)
    staged.expected = staging.events_per_batch(raw)
    events = staging.normalised_events(staging.one_row_per_event_in_batches(raw))
    wh.replace_partitions("stg_events", events, sort=("event_ts",), dealt=True)
    wh.clear("stg_events", [b for b in here if b not in staged.expected])  # all rows of these are gone
    found = wh.read("stg_events", _batches_in(wh, "stg_events", here)).groupBy("ingestion_date", "event_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("event_ts").isNull()).alias("without_time")
    )
    for r in found.collect():
        b = r["ingestion_date"]
        staged.days[b][r["event_date"]] = r["n"]
        staged.events[b] = staged.events.get(b, 0) + r["n"]
        staged.without_time[b] = staged.without_time.get(b, 0) + r["without_time"]
    if differing := [b for b, n in staged.expected.items() if n != staged.events.get(b, 0)]:
        # Two ids of a batch may have one hash, so what does not agree is counted in full.
        staged.expected |= staging.distinct_keys(raw.where(F.col("ingestion_date").isin(differing)))
    return staged


def _prove_new(wh: Warehouse, staged: Staged, known: Days) -> None:
    """Raise if another batch has staged one of the event ids. Equal ids have
    equal times, so only batches with events of the same days can."""
    new = {d for days in staged.days.values() for d in days}
    others = [b for b, days in known.items() if b not in staged.days and new & days.keys()]
    if not others:
        return
    ids = wh.read("stg_events", [b for b, days in staged.days.items() if days]).select("event_id")
    earlier = _on_days(wh, others, new).select("event_id")
    hashed = F.xxhash64("event_id").alias("hash")  # a quarter of an id's length, and few are equal
    if earlier.select(hashed).join(ids.select(hashed), "hash", "left_semi").isEmpty():
        return
    twice = earlier.join(ids, "event_id", "left_semi").first()
    if twice:
        raise quality.CheckFailed(f"event_id {twice[0]} is already staged by another batch")


def _on_days(wh: Warehouse, batches: list[dt.date], days: set) -> DataFrame:
    """Staged events of some days. Each batch is sorted by day, so row groups
    of other days are skipped."""
    day = F.col("event_date")
    wanted = day.isin([d for d in days if d is not None])
    return wh.read("stg_events", sorted(batches)).where(wanted | day.isNull() if None in days else wanted)


def _days_after(new: Days, known: Days) -> tuple[Days, list[tuple], set[dt.date]]:
    """The event days of all batches with the staged ones among them, the rows
    of ``batch_days`` that change, and every day that the staged ones touch.
    Days they had before stay recorded without events, so that a stop before
    the facts are built does not lose them."""
    after, rows, touched = dict(known), [], set()
    for b, days in new.items():
        now = {**dict.fromkeys(known.get(b, {}), 0), **days}
        touched |= {d for d in now if d is not None}
        if now != known.get(b, {}):
            rows += [(b, d, n) for d, n in now.items()]
            after[b] = now
    return after, rows, touched


def _record_days(wh: Warehouse, rows: list[tuple]) -> None:
    if rows:
        wh.replace_partitions("batch_days", wh.spark.createDataFrame(rows, schemas.BATCH_DAYS))


def _events_of(wh: Warehouse, touched: set[dt.date], known: Days) -> DataFrame:
    """Staged events of the touched days, from all known batches."""
    return _on_days(wh, [b for b, days in known.items() if any(days.get(d) for d in touched)], touched)


def _emptied(touched: set[dt.date], known: Days) -> list[dt.date]:
    return sorted(d for d in touched if not any(days.get(d) for days in known.values()))


def _build_facts(wh: Warehouse, touched: set[dt.date], known: Days, calendar: set[dt.date]) -> None:
    """Recompute both facts for the touched days and add new calendar days."""
    events, emptied = _events_of(wh, touched, known), _emptied(touched, known)
    with ThreadPoolExecutor(2) as pool:
        item = pool.submit(wh.replace_partitions, "fact_item_daily", marts.build_fact_item_daily(events), emptied)
        dates = pool.submit(_add_calendar_days, wh, touched, known, calendar)
        wh.replace_partitions("fact_daily_events", marts.build_fact_daily_events(events), emptied)
        item.result()
        dates.result()


def _calendar(wh: Warehouse) -> set[dt.date]:
    return {r["date_key"] for r in wh.read("dim_date").select("date_key").collect()}


def _add_calendar_days(wh: Warehouse, days: set[dt.date], known: Days, calendar: set[dt.date]) -> None:
    """Add days with events that the calendar lacks; written rows never change."""
    missing = sorted(d for d in days - calendar if any(batch.get(d) for batch in known.values()))
    if missing:
        dates = wh.spark.createDataFrame([(d,) for d in missing], "date_key date")
        wh.append("dim_date", marts.calendar_rows(dates).coalesce(1))
        calendar.update(missing)


def apply_property_batches(wh: Warehouse, batches: Iterable) -> None:
    """Store the tree rows, property winners and item categories that the
    batches set, each in the batch's own partition. Later batches keep
    what they set, whatever the order in which batches are applied."""
    batches = sorted({_as_date(b) for b in batches})
    if tree := _batches_in(wh, "raw_category_tree", batches):
        wh.replace_partitions("stg_category_tree", staging.stage_category_tree_per_batch(wh.read("raw_category_tree", tree)), emptied=_without_rows(wh, "raw_category_tree", tree), since=tree[0])
    changed = _batches_in(wh, "raw_item_properties", batches)
    if not changed:
        return
    raw = wh.read("raw_item_properties", changed)
    emptied = _without_rows(wh, "raw_item_properties", changed)
    # The tree as it stood at each batch, straight from its raw rows.
    earlier = [_as_date(p) for p in wh.partitions("raw_category_tree")]
    tree_rows = staging.stage_category_tree_per_batch(wh.read("raw_category_tree", [b for b in earlier if b <= changed[-1]]))
    items = marts.resolve_parents(marts.category_batch_rows(raw), tree_rows, history=True)
    with ThreadPoolExecutor(1) as pool:
        dimension = pool.submit(wh.replace_partitions, "dim_item", items, emptied, since=changed[0])
        wh.replace_partitions("stg_item_properties", staging.staged_property_batches(raw), emptied, since=changed[0], dealt=True)
        dimension.result()


def compact(wh: Warehouse, after: int = 30) -> list[str]:
    """Store the current rows of every keyed table that has taken in more
    than ``after`` batches since it was last stored; return their names.
    To be called between batches."""
    due = [name for name in schemas.MERGED_TABLES if len(wh.batches_to_merge(name)) > after]
    for name in due:
        wh.compact(name)
    return due


def _without_rows(wh: Warehouse, table: str, batches: list[dt.date]) -> list[dt.date]:
    """Batches emptied by a reload."""
    held = {r[0] for r in wh.read(table, batches).select("ingestion_date").distinct().collect()}
    return [b for b in batches if b not in held]


def batch_checks(wh: Warehouse, staged: Staged) -> list[Row]:
    """The three checks of each batch; a batch without events passes."""
    days = {d for days in staged.days.values() for d in days if d is not None}
    stored = [d for d in {_as_date(p) for p in wh.partitions("fact_daily_events")} if d in days]
    covered = {r["date_key"] for r in wh.read("fact_daily_events", stored).select("date_key").distinct().collect()}
    return [row for b, own in staged.days.items() for row in _check_rows(staged, b, own, covered)]


def _check_rows(staged: Staged, b: dt.date, own: dict, covered: set[dt.date]) -> list[Row]:
    uncovered = sum(1 for d in own if d is not None and d not in covered)
    return [
        Row(check=check, ingestion_date=b, passed=observed == expected, observed=observed, expected=expected)
        for check, observed, expected in (
            ("event_counts", staged.events.get(b, 0), staged.expected.get(b, 0)),
            ("event_ts_not_null", staged.without_time.get(b, 0), 0),
            ("fact_coverage", uncovered, 0),
        )
    ]


def refresh_marts(
    spark: SparkSession,
    wh: Warehouse,
    batches: Iterable,
    *,
    run_checks: bool = True,
    properties: bool = True,
    skip_staged: bool = False,
    record_checks: Callable[[DataFrame], None] | None = None,
) -> list[Row]:
    """Apply raw batches ``batches`` (dates) to staging and marts; return
    the check rows (check, ingestion_date, passed, observed, expected).

    Earlier batches must already be applied. Reapplying a batch replaces
    what it wrote before, so a replay changes nothing and a batch whose
    raw rows changed leaves the tables as if the old rows never arrived.
    ``properties`` off limits the run to events and facts.
    An event that another batch has staged is an error, unless ``skip_staged``
    leaves it with that batch.
    ``record_checks`` is given the check rows before a failed one raises.
    """
    checkpoint_root(spark)
    batches = sorted({_as_date(b) for b in batches})
    if not batches:
        return []
    wh.settle()
    staged = stage_batches(wh, batches, properties, skip_staged)
    before = batch_days(wh)
    _prove_new(wh, staged, before)
    known, changed, touched = _days_after(staged.days, before)
    _record_days(wh, changed)
    if touched:
        _build_facts(wh, touched, known, _calendar(wh))
    if not run_checks:
        return []
    checks = batch_checks(wh, staged)
    if record_checks:
        record_checks(spark.createDataFrame(checks, schemas.CHECK_RESULT))
    return quality.raise_on_failure(checks)


def backfill(
    spark: SparkSession, wh: Warehouse, batches: Iterable | None = None, *, run_checks: bool = True, properties: bool = True, together: int = 100
) -> list[Row]:
    """Apply raw batches in ascending date order, checking each and stopping
    at the first failure.

    Up to ``together`` new batches share their passes over the data, while the next
    ones are staged. Each still writes the fact rows that it changes, which
    readers see once the batch before has passed. After a failure the staged rows of later batches
    are there already, but not in any fact.
    """
    checkpoint_root(spark)
    wh.settle()
    todo = sorted({_as_date(b) for b in batches}) if batches is not None else raw_batches(wh)
    known, calendar, rows = batch_days(wh), _calendar(wh), []

    def alone(some: list[dt.date]) -> list[Row]:
        return [r for b in some for r in refresh_marts(spark, wh, [b], run_checks=run_checks, properties=properties)]

    if known.keys() & set(todo):  # a replay may take rows away
        return alone(todo)
    groups = [todo[i : i + together] for i in range(0, len(todo), together)]
    with ThreadPoolExecutor(1) as stager:
        coming = stager.submit(stage_batches, wh, groups[0], properties) if groups else None
        for i, group in enumerate(groups):
            try:
                staged = coming.result()
                if i + 1 < len(groups):
                    coming = stager.submit(stage_batches, wh, groups[i + 1], properties)
                built = _build_each(wh, staged, known, run_checks)
            except Exception:  # of one of the batches; those before it still count
                coming.exception()
                return rows + alone([b for g in groups[i:] for b in g])
            known = _accept_each(wh, built, known, calendar, rows)
    return rows


@dataclass
class Built:
    """One batch of a group: its build, event days and check rows."""

    number: int
    batch: dt.date
    days: dict
    checks: list[Row]


def _build_each(wh: Warehouse, staged: Staged, known: Days, run_checks: bool) -> list[Built]:
    """Write the fact rows that each of some new batches changes, as one build
    per batch, and check them. Readers do not see them yet."""
    _prove_new(wh, staged, known)
    out = [Built(n, b, days, []) for n, (b, days) in enumerate(sorted(staged.days.items()), wh.next_build())]
    known, _, touched = _days_after(staged.days, known)
    covered: dict[int, set] = {}
    if touched:
        since = wh.spark.createDataFrame([(x.batch, x.number) for x in out], "ingestion_date date, since int")
        events = _events_of(wh, touched, known).join(F.broadcast(since), "ingestion_date", "left").fillna(0, ["since"])  # a row per batch
        wh.write_builds({"fact_item_daily": marts.fact_item_daily_by_build(events), "fact_daily_events": marts.fact_daily_events_by_build(events)})
        if run_checks:
            numbers = [x.number for x in out if any(x.days)]
            for r in wh.read_builds("fact_daily_events", numbers).select("build", "date_key").distinct().collect():
                covered.setdefault(r["build"], set()).add(r["date_key"])
    if run_checks:
        for x in out:
            x.checks = _check_rows(staged, x.batch, x.days, covered.get(x.number, set()))
    return out


def _accept_each(wh: Warehouse, built: list[Built], known: Days, calendar: set, rows: list[Row]) -> Days:
    """Let the builds count in order, up to the first that fails a check."""
    good = next((i for i, x in enumerate(built) if not all(r["passed"] for r in x.checks)), len(built))
    taken = built[: good + 1]
    known, changed, touched = _days_after({x.batch: x.days for x in taken}, known)
    _record_days(wh, changed)
    _add_calendar_days(wh, touched, known, calendar)
    for x in taken:
        if any(x.days):
            wh.publish_build(x.number)
        rows += quality.raise_on_failure(x.checks)
    wh.settle([x.number for x in built if any(x.days)])
    return known
