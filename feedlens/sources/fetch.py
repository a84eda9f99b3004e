"""Fetching feed URLs in parallel.

Each subscription's URL is read once by a Python worker (network I/O is the one
step with no built-in Spark expression). Rows are spread over ``partitions`` tasks,
and each task reads its URLs with a small thread pool, since fetching waits on the
network rather than the CPU. A failure - refused connection, HTTP error, timeout,
bad URL, undecodable body or a scheme that is not allowed - marks only that row
failed. There are no retries.

Only ``http`` and ``https`` are read unless ``allow_file`` opts into ``file:`` URLs.
The result should be staged (``stage_fetches``) before it is used twice, so that a
recomputation never reads the network again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from feedlens.plans.storage import write_table

DEFAULT_TIMEOUT_SECONDS = 10.0
DEFAULT_THREADS = 8
# Feeds whose bodies a worker holds at once.
FEEDS_AT_ONCE = 32


def _fetcher(schemes: tuple[str, ...], timeout: float, threads: int, group: int):
    """Build the per-partition fetch function.

    Everything it needs is defined inside it, so it is shipped to Python workers by
    value and does not require this package to be installed on executors.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time
        import urllib.error
        import urllib.parse
        import urllib.request
        from concurrent.futures import ThreadPoolExecutor

        def check_scheme(url: str) -> None:
            scheme = urllib.parse.urlsplit(url).scheme.lower()
            if scheme not in schemes:
                raise ValueError(f"scheme not allowed: {scheme or '(none)'}")

        class CheckedRedirects(urllib.request.HTTPRedirectHandler):
            def redirect_request(self, req, fp, code, msg, headers, newurl):
                check_scheme(newurl)
                return super().redirect_request(req, fp, code, msg, headers, newurl)

        opener = urllib.request.build_opener(CheckedRedirects)

        def read_one(url: str) -> tuple[str | None, str | None]:
            # Whatever goes wrong with one feed is that feed's failure alone.
            try:
                check_scheme(url)
                deadline, parts = time.monotonic() + timeout, []
                with opener.open(url, timeout=timeout) as response:
                    while part := response.read1(1 << 20) if hasattr(response, "read1") else response.read(1 << 20):
                        parts.append(part)
                        if time.monotonic() > deadline:
                            raise TimeoutError(f"not read within {timeout} seconds")
                return b"".join(parts).decode("utf-8"), None
            except urllib.error.HTTPError as e:
                return None, f"HTTP {e.code} {e.reason}"
            except Exception as e:
                return None, str(e) if "scheme not allowed" in str(e) else f"{type(e).__name__}: {e}"

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for whole in batches:
                for start in range(0, len(whole), group):
                    pdf = whole.iloc[start : start + group]
                    results = list(pool.map(read_one, pdf["url"]))
                    bodies = [b for b, _ in results]
                    errors = [e for _, e in results]
                    yield pdf.assign(fetched=[b is not None for b in bodies], body=bodies, error=errors)

    return fetch


def feeds_fetch(
    subscriptions: DataFrame,
    allow_file: bool = False,
    timeout: float = DEFAULT_TIMEOUT_SECONDS,
    partitions: int | None = None,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Read every row's ``url``; adds ``fetched``, ``body`` (NULL on failure) and ``error``."""
    schemes = ("http", "https", "file") if allow_file else ("http", "https")
    n = partitions or subscriptions.sparkSession.sparkContext.defaultParallelism
    schema = StructType(
        [
            *subscriptions.schema.fields,
            StructField("fetched", BooleanType()),
            StructField("body", StringType()),
            StructField("error", StringType()),
        ]
    )
    spread = subscriptions.repartition(n)
    return spread.mapInPandas(_fetcher(schemes, timeout, threads, FEEDS_AT_ONCE), schema)


def stage_fetches(fetched: DataFrame, path: str, run_id: str | None = None) -> DataFrame:
    """Write fetch results once (a new version under ``path``) and return the stored rows,
    so later steps never refetch."""
    return write_table(fetched, path, run_id)
