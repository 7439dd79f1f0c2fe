"""A paged JSON API as a Spark data source: one partition per page.

Page ``n`` is the records at offset ``n * page_size``; every task fetches its
own page on an executor, so pages are fetched in parallel and a failed fetch
is retried by Spark's task retry.  Without ``pages`` or ``total``, the number of
pages is found by fetching a few waves of WAVE_PAGES pages: ever later ones
until one is empty, then between the last two.  This takes it that no whole wave
before the end is empty; :func:`cabstar.plans.pulls.pull_api` reads wave by wave
and needs no such guess.

Options:

* ``source``: ``url:<template>`` with ``{limit}``, ``{offset}``, ``{page}``
  and ``{order}`` placeholders (fetched over HTTP), or ``files:<folder>``
  with one ``page-<n>.json`` per page;
* ``page_size`` (default 10000), ``total`` records (default: all), or the
  number of ``pages`` from ``first_page`` on;
* ``timeout`` seconds for HTTP (default 600), ``order`` (the ordering asked
  of the API, so that pages are stable).

Rows: ``page_no``, ``position`` in the page, ``record`` (the element as JSON
text), and ``fetch_ok`` (false when the page could not be fetched or parsed).
"""

from __future__ import annotations

import json
import math
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Pages requested together; a wave without records is the end.
WAVE_PAGES = 5
SOURCE_NAME = "cabstar_paged"
SCHEMA = "page_no bigint, position int, record string, fetch_ok boolean"


def fetch_page(source: str, page_no: int, limit: int, timeout: float, order: str = "") -> str | None:
    """The body of one page, or None when there is no such page."""
    offset = page_no * limit
    if source.startswith("files:"):
        path = os.path.join(source[len("files:"):], f"page-{page_no}.json")
        if not os.path.exists(path):
            return None
        with open(path, encoding="utf-8") as fh:
            return fh.read()
    if source.startswith("url:"):
        from urllib.request import urlopen

        url = source[len("url:"):].format(limit=limit, offset=offset, page=page_no, order=order)
        with urlopen(url, timeout=timeout) as resp:
            return resp.read().decode("utf-8")
    raise ValueError(f"unknown page source {source!r}")


class PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.source = options["source"]
        self.page_size = int(options.get("page_size", 10000))
        self.total = int(options["total"]) if "total" in options else None
        self.first_page = int(options.get("first_page", 0))
        self.pages = int(options["pages"]) if "pages" in options else None
        self.timeout = float(options.get("timeout", 600))
        self.order = options.get("order", "")

    def partitions(self):
        pages = self.pages
        if pages is None:
            pages = self._count_pages() if self.total is None else math.ceil(max(self.total, 0) / self.page_size)
        # Spark reads one partition at least.
        return [InputPartition(self.first_page + n) for n in range(max(pages, 1))]

    def _is_past_end(self, wave: int) -> bool:
        """Whether no page of the wave has a record."""
        for page_no in range(wave * WAVE_PAGES, (wave + 1) * WAVE_PAGES):
            body = fetch_page(self.source, page_no, self.page_size, self.timeout, self.order)
            if body is not None and "".join(body.split()) != "[]":
                return False
        return True

    def _count_pages(self) -> int:
        last, end = -1, 0
        while not self._is_past_end(end):
            last, end = end, 2 * end + 1
        while end - last > 1:
            middle = (last + end) // 2
            last, end = (last, middle) if self._is_past_end(middle) else (middle, end)
        return end * WAVE_PAGES

    def read(self, partition):
        page_no = partition.value
        body = fetch_page(self.source, page_no, self.page_size, self.timeout, self.order)
        if body is None:
            return
        try:
            items = json.loads(body)
        except ValueError:
            items = None
        if not isinstance(items, list):
            yield (page_no, None, None, False)
            return
        if self.total is not None:
            items = items[:max(self.total - page_no * self.page_size, 0)]
        for pos, item in enumerate(items):
            yield (page_no, pos, json.dumps(item, separators=(",", ":"), ensure_ascii=False), True)


class PagedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedReader(self.options)


def read_paged(spark, source: str, page_size: int = 10000, total: int | None = None, **options):
    """Read a paged API (see the module notes) as a DataFrame of raw records."""
    spark.dataSource.register(PagedSource)
    reader = (spark.read.format(SOURCE_NAME).option("source", source)
              .option("page_size", str(page_size)))
    if total is not None:
        reader = reader.option("total", str(total))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
