"""HTTP result sink: one JSON POST per result row, with the outcome as data.

Delivery runs inside ``mapInPandas`` on the executors, one connection per
partition, so the driver never sees the rows.  A non-2xx status or an I/O
error marks the row undelivered instead of failing the job; a retried task
may send its rows again, and consumers replace results by key, so a resend
is harmless.  ``transport`` can be swapped (for tests or other protocols): it
is called once per connection with the URL and returns a function posting one
body and returning ``(status, error)``.
"""

from __future__ import annotations

import http.client
import math
import socket
import ssl
import time
import zlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from threading import Semaphore
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windtally.functions.jsoncols import entry_json

# Posts that a task keeps in flight at most, one for each of its connections.
IN_FLIGHT = 8

# A connection that answers fewer posts than this in LOOK_S seconds mostly waits, so another one may post beside it.
LOOK_S = 0.05
QUICK_POSTS = 200

# Endpoint the gateway receives results on.
DEFAULT_RESULT_URL = "http://localhost:8080/result"

Poster = Callable[[str], tuple[int | None, str | None]]


def _open_socket(addresses: list[tuple], timeout_s: float) -> socket.socket:
    """A connection to the first of a host's addresses that takes one."""
    error: OSError = ConnectionError("the host has no address")
    for family, kind, protocol, _, address in addresses:
        sock = socket.socket(family, kind, protocol)
        try:
            sock.settimeout(timeout_s)
            sock.connect(address)
            sock.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)
            return sock
        except OSError as exc:
            sock.close()
            error = exc
    raise error


def http_transport(url: str, timeout_s: float = 5.0) -> Poster:
    """POST bodies to ``url`` over one reused HTTP/1.1 connection.

    Every body is attempted; after a connection error the next one opens a new connection.  It does so before
    the request is laid out, and the host is looked up once a second at most, so that while an endpoint is down
    a post costs little more than its attempt.
    """
    parts = urlsplit(url)
    secure = ssl.create_default_context() if parts.scheme == "https" else None
    conn_cls = http.client.HTTPSConnection if secure else http.client.HTTPConnection
    conn = conn_cls(parts.hostname, parts.port, timeout=timeout_s)
    target = parts.path or "/"
    if parts.query:
        target += "?" + parts.query
    addresses, looked_up = [], -math.inf

    def connect() -> None:
        nonlocal addresses, looked_up
        if time.monotonic() - looked_up > 1:
            addresses, looked_up = socket.getaddrinfo(conn.host, conn.port, 0, socket.SOCK_STREAM), time.monotonic()
        sock = _open_socket(addresses, timeout_s)
        conn.sock = secure.wrap_socket(sock, server_hostname=conn.host) if secure else sock

    def post(body: str) -> tuple[int | None, str | None]:
        try:
            if conn.sock is None:
                connect()
            conn.request("POST", target, body=body.encode("utf-8"), headers={"Content-Type": "application/json"})
            response = conn.getresponse()
            response.read()
            return response.status, None
        except (OSError, http.client.HTTPException) as exc:
            conn.close()
            return None, f"{type(exc).__name__}: {exc}"

    return post


def post_results(
    results: DataFrame,
    url: str = DEFAULT_RESULT_URL,
    transport: Callable[[str], Poster] = http_transport,
) -> DataFrame:
    """POST every row's ``{"city","time","distance"}`` body; returns each row with its outcome.

    Rows of one ``(city, time)`` share one of a task's IN_FLIGHT connections and go out in their order.  The
    connections take turns while answers come at once, as threads would only get in each other's way.  While
    answers are slow, all post at the same time, so that one holds back only the keys of its connection.

    Output: the input columns plus ``body``, ``status`` (HTTP status or null),
    ``delivered`` (2xx) and ``error``.
    """
    with_body = results.withColumn("body", entry_json("city", "time", "distance"))
    schema = (
        T.StructType(list(with_body.schema.fields))
        .add("status", T.IntegerType())
        .add("delivered", T.BooleanType())
        .add("error", T.StringType())
    )

    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        posts = [transport(url) for _ in range(IN_FLIGHT)]
        at_once, turns = 1, Semaphore(1)

        def post_lane(post: Poster, bodies: list[tuple[int, str]], told: dict[int, tuple[int | None, str | None]]) -> None:
            with turns:
                for row, body in bodies:
                    told[row] = post(body)

        for pdf in batches:
            lanes: list[list[tuple[int, str]]] = [[] for _ in posts]
            for row, (city, label, body) in enumerate(zip(pdf["city"], pdf["time"], pdf["body"])):
                lanes[zlib.crc32(f"{label} {city}".encode()) % len(lanes)].append((row, body))
            told: dict[int, tuple[int | None, str | None]] = {}
            with ThreadPoolExecutor(len(lanes)) as pool:
                posting = [pool.submit(post_lane, post, bodies, told) for post, bodies in zip(posts, lanes)]
                before = 0
                while wait(posting, LOOK_S).not_done:
                    if at_once < len(lanes) and len(told) - before < QUICK_POSTS * at_once:
                        at_once += 1
                        turns.release()
                    before = len(told)
            for lane in posting:
                lane.result()
            outcomes = [told[row] for row in range(len(pdf))]
            pdf = pdf.copy()
            pdf["status"] = pd.array([s for s, _ in outcomes], dtype="Int32")
            pdf["delivered"] = [s is not None and 200 <= s < 300 for s, _ in outcomes]
            pdf["error"] = [
                e if e is not None else (None if s is not None and 200 <= s < 300 else f"HTTP {s}")
                for s, e in outcomes
            ]
            yield pdf

    return with_body.mapInPandas(deliver, schema)

