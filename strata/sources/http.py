"""Fetching feed responses on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

Fetcher = Callable[[str], "tuple[int | None, bytes]"]


class FetchError(RuntimeError):
    """A request failed or answered with a status other than 200."""


def fetch_json(
    urls: DataFrame,
    url_col: str = "url",
    body_col: str = "body",
    fetcher: Fetcher | None = None,
    timeout: float = 60.0,
    partitions: int | None = None,
) -> DataFrame:
    """GET every URL of a table of URLs on the executors and add the body decoded as UTF-8.

    Each row is fetched once (a URL repeated in the input is fetched per row). Any
    error or a reply other than 200 fails the task and so the job; callers land the
    result only after the job succeeded, so a failed fetch lands nothing. file://
    URLs have no status and count as 200. fetcher(url) -> (status, bytes) replaces
    the HTTP client, for example to add authentication. The URLs are spread over `partitions`
    tasks, by default one per core (requests within a task run one after another).
    """
    out_schema = StructType(list(urls.schema.fields) + [StructField(body_col, StringType())])

    def fetch_batches(batches):
        import urllib.parse
        import urllib.request

        def default_fetch(url):
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None)
                if status is None and urllib.parse.urlparse(url).scheme == "file":
                    status = 200
                return status, resp.read()

        get = fetcher or default_fetch
        for pdf in batches:
            done, bodies = 0, []
            for url in pdf[url_col]:
                try:
                    status, data = get(url)
                except Exception as exc:
                    raise FetchError(f"request to {url} failed: {exc}") from exc
                if status != 200:
                    raise FetchError(f"request to {url} answered {status}")
                bodies.append(data.decode("utf-8"))
                if len(bodies) == 16:  # hold no more than a few bodies at once
                    yield pdf.iloc[done : done + 16].assign(**{body_col: bodies})
                    done, bodies = done + 16, []
            yield pdf.iloc[done:].assign(**{body_col: bodies})

    tasks = partitions or urls.sparkSession.sparkContext.defaultParallelism
    return urls.repartition(tasks).mapInPandas(fetch_batches, out_schema)
