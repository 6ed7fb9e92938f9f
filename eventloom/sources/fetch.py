"""Downloading archive hours into the landing folder.

The manifest (one row per hour and URL) is spread over tasks and each task
fetches its URLs and writes the bodies straight into the landing folder
through ``pyarrow.fs`` (local, HDFS, S3 or GCS paths alike), so downloads run
in parallel on the executors and no body passes through the driver. Every URL
yields one fetch-log row: ``ok``, ``http_<code>`` (not saved), ``timeout`` or
``error`` - a failed hour is recorded, never silently skipped, and never stops
the other downloads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_LOG_SCHEMA = (
    "request_id BIGINT, archive_hour STRING, url STRING, status STRING, file_name STRING, "
    "n_bytes BIGINT, fetched_at TIMESTAMP"
)

Transport = Callable[[str, float], tuple[int, bytes]]


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """GET ``url``; the status code and body (the body is empty unless the status is 200)."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            # file:// responses carry no status; a readable file is a hit.
            return response.status or 200, response.read()
    except urllib.error.HTTPError as err:
        return err.code, b""
    except urllib.error.URLError as err:
        if url.startswith("file:") and isinstance(err.reason, FileNotFoundError):
            return 404, b""
        if isinstance(err.reason, TimeoutError):  # a connection that was never made
            raise err.reason from err
        raise OSError(str(err.reason)) from err


def landed_file_name(archive_hour: str, run_id: str, shard: int = 0) -> str:
    """``<archive_hour>-s<shard>_<run_id>.json.gz`` with a two-digit shard."""
    return f"{archive_hour}-s{shard:02d}_{run_id}.json.gz"


def fetch_archive(
    manifest: DataFrame,
    landing_dir: str,
    run_id: str,
    timeout: float = 10.0,
    transport: Transport | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Download every manifest URL into ``landing_dir``; one fetch-log row per URL.

    ``manifest`` needs ``request_id``, ``archive_hour`` and ``url``. Files are
    named by archive hour and ``run_id``, so a re-fetch lands beside earlier
    runs instead of replacing them. URLs are spread over ``parallelism`` tasks,
    by default a few per core, as they mostly wait.
    """
    get = transport or http_get
    folder = landing_dir.rstrip("/")
    urls = manifest.select("request_id", "archive_hour", "url").dropDuplicates(["url"])
    urls = urls.repartition(parallelism or 4 * manifest.sparkSession.sparkContext.defaultParallelism, "url")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import socket
        import uuid

        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            rows = []
            for request_id, hour, url in zip(batch["request_id"], batch["archive_hour"], batch["url"]):
                name, size = None, None
                try:
                    code, body = get(url, timeout)
                    if code == 200:
                        name = landed_file_name(hour, run_id)
                        # A retried or speculative task may write the same file: write
                        # under a private name and move it into place when complete.
                        tmp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
                        with filesystem.open_output_stream(tmp, compression=None) as out:
                            out.write(body)
                        filesystem.move(tmp, f"{root}/{name}")
                        status, size = "ok", len(body)
                    else:
                        status = f"http_{code}"
                except (TimeoutError, socket.timeout):
                    status = "timeout"
                except OSError:
                    status = "error"
                rows.append((request_id, hour, url, status, name, size, dt.datetime.now(dt.timezone.utc)))
            yield pd.DataFrame(
                rows, columns=["request_id", "archive_hour", "url", "status", "file_name", "n_bytes", "fetched_at"]
            )

    return urls.mapInPandas(fetch, FETCH_LOG_SCHEMA).withColumn("n_bytes", F.col("n_bytes").cast("bigint"))


LANDING_LOG_SCHEMA = "archive_hour STRING, url STRING, status STRING, file_name STRING, n_lines BIGINT"
_CHUNK = 1 << 20


def open_url(url: str, timeout: float) -> BinaryIO | None:
    """The answer to a GET as a stream; None for any answer but OK. Raises TimeoutError if none comes in time."""
    import urllib.error
    import urllib.request

    try:
        return urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError:
        return None
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError):  # a file:// archive without this hour
            return None
        if isinstance(err.reason, TimeoutError):
            raise err.reason from err
        raise


def land_archive(
    hours: DataFrame, landing_dir: str, run_id: str, timeout: float = 10.0, opener: Callable[[str, float], BinaryIO | None] | None = None
) -> DataFrame:
    """Land every archive hour as ``<archive_hour>_<run_id>.json.gz``, unchanged; one log row per hour.

    ``hours`` needs ``archive_hour`` and ``url``; an hour asked for several
    times is fetched once. Its status is ``landed``, ``missing`` (any answer but
    OK) or ``timeout``; any other error fails the run. ``n_lines`` counts the
    lines of a landed file. Files pass through a task in pieces, whatever their
    size, and appear under their name only when complete, so repeating a run
    leaves the same files and other runs' files are not touched. Write the log
    to a table before using it twice: each use of this frame fetches again.
    """
    fetch_one, folder = opener or open_url, landing_dir.rstrip("/")
    urls = hours.select("archive_hour", "url").distinct()
    urls = urls.repartition(4 * hours.sparkSession.sparkContext.defaultParallelism, "archive_hour")

    def land(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            rows = []
            for hour, url in zip(batch["archive_hour"], batch["url"]):
                status, name, lines = "missing", None, None
                try:
                    stream = fetch_one(url, timeout)
                    if stream is not None:
                        name = f"{hour}_{run_id}.json.gz"
                        with stream:
                            lines = _land(filesystem, stream, f"{root}/{name}")
                        status = "landed"
                except TimeoutError:
                    status, name = "timeout", None
                rows.append((hour, url, status, name, lines))
            log = pd.DataFrame(rows, columns=["archive_hour", "url", "status", "file_name", "n_lines"])
            yield log.astype({"n_lines": "Int64"})

    return urls.mapInPandas(land, LANDING_LOG_SCHEMA)


def _land(filesystem, stream: BinaryIO, path: str) -> int:
    """Copy a gzip stream to ``path`` by way of a private name; the number of lines in it."""
    import gzip
    import uuid

    folder, name = path.rsplit("/", 1)
    private = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(private, compression=None) as out:
        while piece := stream.read(_CHUNK):
            out.write(piece)
    lines, last = 0, b"\n"
    with filesystem.open_input_stream(private, compression=None) as back, gzip.GzipFile(fileobj=back) as text:
        while piece := text.read(_CHUNK):
            lines, last = lines + piece.count(b"\n"), piece[-1:]
    filesystem.move(private, path)
    return lines + (last != b"\n")
