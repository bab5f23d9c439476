"""The statistics API as a table of points that Spark reads and filters by series and dates.

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(api_table())
    points = spark.read.format("series_api").option("url", template).load()
    points.where("series_id IN ('21', '011') AND obs_date BETWEEN '2024-01-01' AND '2024-03-31'")

Only the series and days of the filters are requested, always with both dates, so a query must name its
series and both ends of its dates; without filters they come from the options ``series`` (codes separated by
commas), ``start`` and ``end`` (ISO dates). Long spans are cut into windows that the API accepts.
"""

import datetime as dt
import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from seriesforge.sources.http import DEFAULT_TIMEOUT, http_get

MAX_DAYS = 90
REQUESTS_PER_TASK = 16
DATE_TEXT = "%d/%m/%Y"
DAY = dt.timedelta(days=1)

# Executors may not have this package installed; the reader travels with the task instead.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Requests(InputPartition):
    """The requests of one task, as pairs of series id and URL."""

    urls: list[tuple[str, str]]


def _date(text: str | None) -> dt.date | None:
    """A point's day-first date, or None for anything else."""
    try:
        return dt.datetime.strptime(text, DATE_TEXT).date() if len(text) == 10 else None
    except (TypeError, ValueError):
        return None


class ApiReader(DataSourceReader):
    def __init__(self, options: dict, transport):
        self.template = options["url"]
        self.per_task = int(options.get("requestsPerTask", REQUESTS_PER_TASK))
        self.transport = transport
        codes = [code.strip() for code in options.get("series", "").split(",")]
        self.series = {code for code in codes if code} or None
        self.first = dt.date.fromisoformat(options["start"]) if "start" in options else None
        self.last = dt.date.fromisoformat(options["end"]) if "end" in options else None

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow the requests by ``filters``. Spark checks them all again, as the API may answer other days."""
        for f in filters:
            match f:
                case EqualTo(("series_id",), code):
                    self._only({code})
                case In(("series_id",), codes):
                    self._only(set(codes))
                case EqualTo(("obs_date",), day):
                    self._between(day, day)
                case GreaterThanOrEqual(("obs_date",), day):
                    self._between(day, None)
                case GreaterThan(("obs_date",), day):
                    self._between(day + DAY, None)
                case LessThanOrEqual(("obs_date",), day):
                    self._between(None, day)
                case LessThan(("obs_date",), day):
                    self._between(None, day - DAY)
            yield f

    def _only(self, codes: set) -> None:
        self.series = codes if self.series is None else self.series & codes

    def _between(self, first: dt.date | None, last: dt.date | None) -> None:
        self.first = max(filter(None, (self.first, first)), default=None)
        self.last = min(filter(None, (self.last, last)), default=None)

    def partitions(self) -> list[Requests]:
        if self.series is None or self.first is None or self.last is None:
            raise ValueError("name the series and both ends of the dates, as filters or as the options series, start and end")
        urls = []
        for code in sorted(filter(None, self.series)):
            start = self.first
            while start <= self.last:
                end = min(self.last, start + MAX_DAYS * DAY)
                url = self.template.replace("{code}", code).replace("{start}", f"{start:{DATE_TEXT}}").replace("{end}", f"{end:{DATE_TEXT}}")
                urls.append((code, url))
                start = end + DAY
        return [Requests(urls[at : at + self.per_task]) for at in range(0, len(urls), self.per_task)] or [Requests([])]

    def read(self, partition: Requests) -> Iterator[tuple]:
        for code, url in partition.urls:
            status, body, error = self.transport(url, DEFAULT_TIMEOUT)
            points = json.loads(body) if status == 200 else None
            if not isinstance(points, list):
                raise RuntimeError(f"fetch of series {code} failed: {error or status}")
            for point in points:
                yield code, _date(point.get("data")), point.get("valor")


def api_table(transport=http_get) -> type[DataSource]:
    """The data source ``series_api``, which sends its requests through ``transport``."""

    class SeriesApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "series_api"

        def schema(self) -> str:
            return "series_id string, obs_date date, value_text string"

        def reader(self, schema) -> DataSourceReader:
            return ApiReader(self.options, transport)

    return SeriesApi
