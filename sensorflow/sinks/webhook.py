"""Delivering alert notifications to a signed chat webhook.

The outbox (one row per alert, keyed by ``alert_key``) is built with Spark
expressions.  Delivery runs in ``foreachPartition``: each task reads the
secret from its own environment, signs every request at send time and posts
it and logs the answer.  The next run sends only what no logged attempt
delivered, so each alert is sent at least once and, barring a crash between
answer and log, only once.
"""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, Row, SparkSession

from sensorflow.operators.deliveries import with_accepted
from sensorflow.schemas import DELIVERY_ATTEMPT


def signature(secret: str, millis: int) -> str:
    """URL-encoded Base64 of HMAC-SHA256 over ``"<millis>\\n<secret>"`` keyed by the secret."""
    digest = hmac.new(secret.encode("utf-8"), f"{millis}\n{secret}".encode("utf-8"), hashlib.sha256).digest()
    return urllib.parse.quote_plus(base64.b64encode(digest).decode("ascii"))


def signed_url(base_url: str, secret: str, millis: int) -> str:
    """The webhook URL with the send time and its signature as parameters."""
    sep = "&" if "?" in base_url else "?"
    return f"{base_url}{sep}timestamp={millis}&sign={signature(secret, millis)}"


def text_message(body: str, at_all: bool, at_users: list[str] | None) -> dict:
    """A chat text message with optional mentions."""
    return {"msgtype": "text", "text": {"content": body},
            "at": {"isAtAll": bool(at_all), "atUserIds": list(at_users or [])}}


def post_json(url: str, payload: dict, timeout: float = 10.0) -> tuple[int, str]:
    """POST a JSON payload; returns the status and the body of the answer."""
    req = urllib.request.Request(url, data=json.dumps(payload).encode("utf-8"),
                                 headers={"Content-Type": "application/json"}, method="POST")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as refused:
        return refused.code, refused.read().decode("utf-8", "replace")


def is_accepted(status: int | None, reply: str | None) -> bool:
    """Whether an answer says that the message was taken, by the rule of ``operators.deliveries.with_accepted``."""
    try:
        code = json.loads(reply or "").get("errcode")
    except (ValueError, AttributeError):
        return False
    return status == 200 and type(code) in (int, float) and code == 0


def secret_from_env(name: str) -> Callable[[], str]:
    """Read the secret from an environment variable of the executor (e.g. set with ``spark.executorEnv``)."""

    def read() -> str:
        return os.environ[name]

    return read


def secret_from_file(path: str) -> Callable[[], str]:
    """Read the secret from a file every executor can open."""

    def read() -> str:
        with open(path, encoding="utf-8") as f:
            return f.read().strip()

    return read


def _log_file(folder: str) -> pyarrow.NativeFile:
    """A new file in the shared log folder, opened by the task that writes it."""
    files, path = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    files.create_dir(path, recursive=True)
    return files.open_output_stream(f"{path}/{uuid.uuid4().hex}.json", buffer_size=0)


def deliver(outbox: DataFrame, log_folder: str, base_url: str, read_secret: Callable[[], str],
            send: Callable[[str, dict], tuple[int, str]] = post_json, retries: int = 3) -> None:
    """Send every outbox row from the executors and log each attempt as it happens.

    ``read_secret`` runs on each executor (see ``secret_from_env`` and
    ``secret_from_file``); the secret never appears in a query plan.  Each
    request is signed when it is sent and tried again up to ``retries`` times.
    A message that is never accepted doesn't hold up the others.  Each task
    appends to a log file of its own, so what it sent stays known if it fails.
    """

    def send_partition(rows: Iterator[Row]) -> None:
        rows = iter(rows)
        first = next(rows, None)
        if first is None:
            return
        secret = read_secret()
        with _log_file(log_folder) as log:
            for row in chain([first], rows):
                payload = text_message(row["body"], row["at_all"], row["at_users"])
                for attempt in range(retries + 1):
                    sent_at = datetime.now(timezone.utc)
                    try:
                        status, reply = send(signed_url(base_url, secret, int(sent_at.timestamp() * 1000)), payload)
                    except OSError:
                        status, reply = None, None
                    line = {"attempt_id": uuid.uuid4().int >> 65, "alert_key": row["alert_key"],
                            "sent_at": sent_at.isoformat(), "status": status, "reply": reply}
                    log.write((json.dumps(line) + "\n").encode())
                    log.flush()
                    if is_accepted(status, reply):
                        break
                    if attempt < retries:
                        time.sleep(2**attempt)

    outbox.select("alert_key", "body", "at_all", "at_users").foreachPartition(send_partition)


def read_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """All logged attempts: ``attempt_id, alert_key, sent_at, status, reply``; none if nothing was sent yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(log_folder)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], DELIVERY_ATTEMPT)
    return spark.read.schema(DELIVERY_ATTEMPT).option("recursiveFileLookup", "true").json(log_folder)


def deliver_open(outbox: DataFrame, log_folder: str, base_url: str, read_secret: Callable[[], str],
                 send: Callable[[str, dict], tuple[int, str]] = post_json, retries: int = 3) -> DataFrame:
    """Deliver the outbox rows that no logged attempt delivered, one per key; returns this run's attempts."""
    spark = outbox.sparkSession
    delivered = with_accepted(read_log(spark, log_folder)).where("ok").select("alert_key")
    # Fixed once, in the shared checkpoint folder: sending again must not see its own log.
    todo = outbox.dropDuplicates(["alert_key"]).join(delivered, "alert_key", "left_anti").checkpoint(eager=True)
    run = f"{log_folder}/run-{uuid.uuid4().hex}"
    deliver(todo, run, base_url, read_secret, send, retries)
    return read_log(spark, run)
