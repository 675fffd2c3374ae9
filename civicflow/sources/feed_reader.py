"""Fetches the paged JSON feed as a Spark data source, in batches or as a stream.

``spark.read`` or ``spark.readStream`` with ``format("civicflow_feed")`` yields
one row per request made, in the layout of stored pages. Each feed and creation
day is one input partition, so days are fetched in parallel by the executors;
a task asks for its day page by page, in creation order, until a page holds
fewer records than were asked for. A page is yielded as soon as it arrives.

The stream's position is the next day to fetch. Spark keeps it in the query's
checkpoint, so a restarted query goes on after the last day that it finished,
and new days are fetched as they pass.

Options:
    start_day, end_day   first and last creation day (ISO dates, inclusive);
                         without an end day, up to yesterday
    endpoint             URL of the feed
    saved                folder of responses from ``save_responses`` to replay
                         instead of asking the endpoint
    feed                 name stored in the ``feed`` column (default 'feed-00');
                         saved responses bring their own
    page_size            records per page (default 50000)
    timeout              seconds per request (default 60)
    on_failure           'raise' (default), or 'report': a day whose request
                         fails ends with a row that has no body, and the other
                         days go on

A request without a valid answer is a failure, never an empty page: only a
short page ends a day."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow.dataset
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from civicflow.schemas import API_PAGES_SCHEMA
from civicflow.sources import api_feed

NAME = "civicflow_feed"
NO_ANSWER = 0  # status of a request that got no response


def day_query(day: dt.date, limit: int, offset: int) -> dict[str, str]:
    """Query parameters of one page: records created in [day, day + 1),
    ordered by creation time and key so that paging is stable."""
    nxt = day + dt.timedelta(days=1)
    return {
        "$where": f"created_date >= '{day.isoformat()}T00:00:00' AND created_date < '{nxt.isoformat()}T00:00:00'",
        "$order": "created_date ASC, unique_key ASC",
        "$limit": str(limit),
        "$offset": str(offset),
    }


class DayPartition(InputPartition):
    def __init__(self, feed: str, day: dt.date):
        self.feed = feed
        self.day = day


class Endpoint:
    """Answers from the feed's URL."""

    def __init__(self, options: dict[str, str]):
        self.url = options["endpoint"]
        self.feed = options.get("feed", "feed-00")
        self.timeout = float(options.get("timeout", "60"))

    def days(self, first: dt.date, last: dt.date) -> list[DayPartition]:
        return [DayPartition(self.feed, first + dt.timedelta(days=i)) for i in range((last - first).days + 1)]

    def answers(self, part: DayPartition, limit: int) -> Iterator[tuple]:
        """(page_id, fetched_at, status, body) of offsets 0, limit, 2 * limit, ..."""
        offset = 0
        while True:
            url = f"{self.url}?{urllib.parse.urlencode(day_query(part.day, limit, offset))}"
            fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as response:
                    status, body = response.status, response.read().decode("utf-8")
            except urllib.error.HTTPError as error:
                status, body = error.code, None
            except OSError:
                status, body = NO_ANSWER, None
            name = f"{part.feed}/{part.day}/{offset}/{fetched_at}".encode()
            yield int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "big") >> 1, fetched_at, status, body
            offset += limit


class SavedResponses:
    """Answers from a folder written by ``save_responses``, on any file system
    that Arrow can read."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["saved"]

    def _open(self) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(self.folder)

    def days(self, first: dt.date, last: dt.date) -> list[DayPartition]:
        files, path = self._open()
        found = []
        for entry in files.get_file_info(pyarrow.fs.FileSelector(path, recursive=True)):
            parts = dict(part.split("=", 1) for part in entry.path.split("/") if "=" in part)
            if entry.type == pyarrow.fs.FileType.Directory and "fetch_day" in parts:
                day = dt.date.fromisoformat(parts["fetch_day"])
                if first <= day <= last:
                    found.append(DayPartition(urllib.parse.unquote(parts["feed"]), day))
        return found

    def answers(self, part: DayPartition, limit: int) -> Iterator[tuple]:
        files, path = self._open()
        folder = f"{path.rstrip('/')}/feed={urllib.parse.quote(part.feed)}/fetch_day={part.day}"
        rows = pyarrow.dataset.dataset(folder, filesystem=files, format="parquet").to_table().to_pylist()
        by_offset = {row["page_offset"]: row for row in rows}
        offset = 0
        while True:
            row = by_offset.get(offset)
            if row is None:
                yield None, dt.datetime.now(), NO_ANSWER, None
            else:
                yield row["page_id"], row["fetched_at"], row["http_status"], row["body"]
            offset += limit


class FeedPages:
    """The days to fetch and their pages, for both readers."""

    def __init__(self, options: dict[str, str]):
        if "endpoint" not in options and "saved" not in options:
            raise ValueError("the feed needs an 'endpoint' or 'saved' option")
        self.start = dt.date.fromisoformat(options["start_day"])
        self.end = dt.date.fromisoformat(options["end_day"]) if "end_day" in options else None
        self.page_size = int(options.get("page_size", "50000"))
        self.reports = options.get("on_failure", "raise") == "report"
        self.source = SavedResponses(options) if "saved" in options else Endpoint(options)

    def last_day(self) -> dt.date:
        return self.end or dt.date.today() - dt.timedelta(days=1)

    def read(self, partition: DayPartition) -> Iterator[tuple]:
        feed, day = partition.feed, partition.day
        for number, (page_id, fetched_at, status, body) in enumerate(self.source.answers(partition, self.page_size)):
            offset = number * self.page_size
            try:
                records = json.loads(body) if status == 200 and body is not None else None
            except ValueError:
                records = None
            failed = not isinstance(records, list)
            if failed and not self.reports:
                raise OSError(f"{feed} gave no valid page for {day} at offset {offset} (status {status})")
            yield page_id, feed, day, offset, self.page_size, fetched_at, status, None if failed else body
            if failed or len(records) < self.page_size:
                return


class FeedBatchReader(FeedPages, DataSourceReader):
    def partitions(self) -> list[DayPartition]:
        return self.source.days(self.start, self.last_day())


class FeedStreamReader(FeedPages, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"next_day": self.start.isoformat()}

    def latestOffset(self) -> dict:
        return {"next_day": max(self.last_day() + dt.timedelta(days=1), self.start).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[DayPartition]:
        first, after = (dt.date.fromisoformat(offset["next_day"]) for offset in (start, end))
        return self.source.days(first, after - dt.timedelta(days=1))


class FeedPagesDataSource(DataSource):
    """The paged JSON feed as a source of raw pages."""

    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> StructType:
        return API_PAGES_SCHEMA

    def reader(self, schema: StructType) -> FeedBatchReader:
        return FeedBatchReader(self.options)

    def streamReader(self, schema: StructType) -> FeedStreamReader:
        return FeedStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes the feed available as a format of this session."""
    spark.dataSource.register(FeedPagesDataSource)


def fetch_day(spark: SparkSession, day: dt.date, **options: str) -> DataFrame:
    """One day's pages; fails if the feed does not answer all requests."""
    register(spark)
    return spark.read.format(NAME).options(start_day=day.isoformat(), end_day=day.isoformat(), **options).load()


def save_responses(pages: DataFrame, folder: str) -> None:
    """Saves the answer to each request that stored pages hold: the valid page
    fetched last, or else a failed one. Each feed and day has its own folder."""
    checked = api_feed.page_verdicts(pages)
    order = F.struct(F.col("verdict") == "ok", "fetched_at", "page_id")
    answer = checked.groupBy("feed", "fetch_day", "page_offset").agg(F.max(order)["page_id"].alias("page_id"))
    kept = pages.join(answer.select("page_id"), "page_id", "left_semi")
    kept = kept.select("feed", "fetch_day", "page_offset", "page_id", "fetched_at", "http_status", "body")
    kept.repartition("feed", "fetch_day").write.partitionBy("feed", "fetch_day").parquet(folder)
