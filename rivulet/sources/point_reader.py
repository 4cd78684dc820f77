"""Reading points from a time-series store's HTTP query API, in parallel time slices.

``PointsDataSource`` is a Spark Python data source (format ``"points"``).  The
query window ``[start, stop)`` is cut into ``slices`` equal time slices, one
input partition each, so executors fetch slices in parallel and the driver
never sees a point.  Each task posts one Flux query for its slice and turns
the CSV answer into rows of the point schema as it arrives.

Filters of an ordinary ``where`` run in the store: comparisons of ``time`` with
an instant narrow the window, and ``measurement``, ``field`` and ``word`` equal
to a text, or one of several, become part of the query.  This needs the setting
``spark.sql.python.filterPushdown.enabled``.

Options: ``url``, ``org``, ``token``, ``bucket``, ``measurement`` (optional),
``start`` and ``stop`` (ISO instants, UTC; optional where filters give them),
``slices`` (default 8).
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import urllib.request
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
)

PUSHDOWN_KEY = "spark.sql.python.filterPushdown.enabled"
TAGS = {"measurement": "_measurement", "field": "_field", "word": "word"}
MICROSECOND = dt.timedelta(microseconds=1)
POINT_SCHEMA = "measurement string, field string, word string, value double, time timestamp"


def _instant(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def parse_rfc3339(text: str) -> dt.datetime:
    """UTC instant of RFC 3339 text; a fraction beyond microseconds is cut off."""
    body = text.strip().replace("z", "Z")
    zone = "+00:00"
    if body.endswith("Z"):
        body = body[:-1]
    elif len(body) > 6 and body[-6] in "+-" and body[-3] == ":":
        body, zone = body[:-6], body[-6:]
    if "." in body:
        whole, fraction = body.split(".", 1)
        body = f"{whole}.{(fraction + '000000')[:6]}"
    return dt.datetime.fromisoformat(body + zone).astimezone(dt.timezone.utc)


def _rfc3339(value: dt.datetime) -> str:
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def time_slices(start: str, stop: str, slices: int) -> list[tuple[str, str]]:
    """``slices`` consecutive, non-overlapping ``[from, to)`` windows covering ``[start, stop)``."""
    lo, hi = _instant(start), _instant(stop)
    if hi <= lo or slices < 1:
        return []
    step = (hi - lo) / slices
    edges = [lo + step * i for i in range(slices)] + [hi]
    return [(_rfc3339(a), _rfc3339(b)) for a, b in zip(edges, edges[1:]) if b > a]


def flux_text(value: str) -> str:
    """A Flux string literal; ``${`` would start an expression."""
    return json.dumps(value, ensure_ascii=False).replace("${", "\\${")


def flux_query(bucket: str, start: str, stop: str, tags: Iterable[tuple[str, Iterable[str]]] = ()) -> str:
    """Flux text selecting the points of ``bucket`` in ``[start, stop)`` whose tags each have one of the given values."""
    query = f"from(bucket: {flux_text(bucket)}) |> range(start: {start}, stop: {stop})"
    for name, values in tags:
        any_of = " or ".join(f"r.{TAGS[name]} == {flux_text(v)}" for v in values)
        query += f" |> filter(fn: (r) => {any_of})"
    return query


def parse_points_csv(lines: Iterable[str]) -> Iterator[tuple]:
    """Point rows from the lines of a query answer in CSV: tables separated by blank lines, each with a header row."""
    header: list[str] | None = None
    for row in csv.reader(lines):
        if not row or all(cell == "" for cell in row):
            header = None
            continue
        if row[0].startswith("#"):
            continue
        if header is None:
            header = row
            continue
        rec = dict(zip(header, row))
        if "_time" not in rec or rec.get("_value", "") == "":
            continue
        time = parse_rfc3339(rec["_time"])
        yield (rec.get("_measurement"), rec.get("_field"), rec.get("word") or None, float(rec["_value"]), time)


class _Slice(InputPartition):
    def __init__(self, start: str, stop: str) -> None:
        self.start = start
        self.stop = stop


def post_query(options: dict[str, str], query: str) -> Iterator[str]:
    """Lines of the store's answer to a query, as they arrive."""
    body = json.dumps({"query": query, "type": "flux", "dialect": {"header": True, "annotations": []}}).encode("utf-8")
    request = urllib.request.Request(
        f"{options['url'].rstrip('/')}/api/v2/query?org={urllib.request.quote(options['org'])}",
        data=body,
        method="POST",
        headers={
            "Authorization": f"Token {options['token']}",
            "Content-Type": "application/json",
            "Accept": "application/csv",
        },
    )
    with urllib.request.urlopen(request, timeout=float(options.get("timeout", "60"))) as response:
        yield from io.TextIOWrapper(response, encoding="utf-8", newline="")


class PointsReader(DataSourceReader):
    """Plans one partition per time slice and reads each slice from the store."""

    def __init__(self, options: dict[str, str], ask: Callable[[dict[str, str], str], Iterable[str]] = post_query) -> None:
        self.options = options
        self.ask = ask
        self.start = [_instant(options["start"])] if "start" in options else []
        self.stop = [_instant(options["stop"])] if "stop" in options else []
        self.tags = [("measurement", [options["measurement"]])] if "measurement" in options else []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over the filters that the store can apply; Spark applies the others."""
        for given in filters:
            if not self._takes(given):
                yield given

    def _takes(self, given: Filter) -> bool:
        column = ".".join(getattr(given, "attribute", ()))
        if column == "time":
            # Points are read to the microsecond, so the next one begins what is later.
            if isinstance(given, IsNotNull):
                return True
            if not isinstance(given, (EqualTo, GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual)):
                return False
            value = given.value if given.value.tzinfo else given.value.replace(tzinfo=dt.timezone.utc)
            if isinstance(given, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                self.start.append(value + MICROSECOND * isinstance(given, GreaterThan))
            if isinstance(given, (EqualTo, LessThan, LessThanOrEqual)):
                self.stop.append(value + MICROSECOND * (not isinstance(given, LessThan)))
            return True
        if column in TAGS and isinstance(given, (EqualTo, In)):
            values = [v for v in (given.value if isinstance(given, In) else [given.value]) if v is not None]
            # An empty tag is read as null, which equals nothing.
            if values and "" not in values:
                self.tags.append((column, values))
                return True
        return False

    def partitions(self) -> list[_Slice]:
        """One input partition per time slice of the window that options and filters leave."""
        if not self.start or not self.stop:
            raise ValueError("give start and stop, or filter on time from both sides")
        window = max(self.start).isoformat(), min(self.stop).isoformat()
        return [_Slice(a, b) for a, b in time_slices(*window, int(self.options.get("slices", "8")))]

    def read(self, partition: _Slice | None) -> Iterator[tuple]:
        """Point rows of one time slice, fetched by the task that owns it; an empty window has none."""
        if partition is not None:
            query = flux_query(self.options["bucket"], partition.start, partition.stop, self.tags)
            yield from parse_points_csv(self.ask(self.options, query))


class PointsDataSource(DataSource):
    """Spark data source ``points``: the points of a store's bucket in a time window.

    A subclass can set ``ask`` to reach the store in another way.
    """

    ask = staticmethod(post_query)

    @classmethod
    def name(cls) -> str:
        """The format name: ``spark.read.format("points")``."""
        return "points"

    def schema(self) -> str:
        """The point schema every read yields."""
        return POINT_SCHEMA

    def reader(self, schema) -> PointsReader:
        """A reader for the options this source was given."""
        return PointsReader(dict(self.options), self.ask)
