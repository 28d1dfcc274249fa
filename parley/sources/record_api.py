"""A Spark data source over an external record API (live article feed).

``spark.read.format("record_api").option("url", ...).load()`` pages through
``GET <url>?pageSize=N&offset=<token>`` responses of the form
``{"records": [{"id": ..., "fields": {...}}], "offset": <next token>}`` and
yields the feed's declared columns, cast the same way as landed JSON pages.
The API's paging is sequential (each page names the next), so the read is a
single partition; downstream work spreads as usual.  The API key is read on
the executor from the environment variable named by ``key_env``.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from parley.schemas import TABLES


def _int(value):
    try:
        return int(value) if value is not None and str(value).strip() != "" else None
    except (TypeError, ValueError):
        return None


def _ts(value):
    if value is None:
        return None
    try:
        return dt.datetime.fromisoformat(str(value).replace("Z", "+00:00")).replace(tzinfo=None)
    except ValueError:
        return None


def record_to_row(record: dict) -> tuple:
    """One API record as a feed row (unreadable values become nulls)."""
    f = record.get("fields") or {}
    return (_int(f.get("article_id")), f.get("url"), f.get("email"),
            _ts(f.get("created_at")), _ts(f.get("last_update")))


def http_page(url: str, key_env: str, timeout: float = 60.0):
    """The default page function: GET with a bearer token, JSON body."""

    def get(offset: str | None, page_size: int) -> dict:
        query = {"pageSize": page_size}
        if offset:
            query["offset"] = offset
        req = urllib.request.Request(f"{url}?{urllib.parse.urlencode(query)}",
                                     headers={"Authorization": f"Bearer {os.environ[key_env]}"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    return get


class RecordApiReader(DataSourceReader):
    """Reads the API's pages in order, one partition."""
    def __init__(self, options: dict, page_fn=None):
        self.url = options.get("url")
        self.key_env = options.get("key_env", "RECORD_API_KEY")
        self.page_size = int(options.get("page_size", "100"))
        self.page_fn = page_fn

    def partitions(self):
        return [InputPartition(0)]

    def read(self, partition):
        get = self.page_fn or http_page(self.url, self.key_env)
        offset = None
        while True:
            body = get(offset, self.page_size)
            for record in body.get("records") or []:
                yield record_to_row(record)
            offset = body.get("offset")
            if not offset:
                break


class RecordApiDataSource(DataSource):
    """``format("record_api")``: the article feed read live from its API."""

    @classmethod
    def name(cls):
        return "record_api"

    def schema(self):
        return TABLES["article_feed"]

    def reader(self, schema):
        return RecordApiReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("record_api")`` available in this session."""
    spark.dataSource.register(RecordApiDataSource)
