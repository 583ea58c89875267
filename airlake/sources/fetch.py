"""Fetching device history from the platform's API, one request per workspace
and hour.

What answers is exchangeable: :class:`HistoryApi` calls the live API, and
:class:`SavedResponses` answers from responses fetched earlier, to rehearse a
fetch or to work without the platform.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.schemas import METRIC_NAMES

QUERY = """query {
  allDevices(inWorkspace: %s) {
    id
    verboseName
    serialNumber
    history(fields: %s, timerangestart: %s, timerangeend: %s, resolution: "raw")
  }
}"""


@dataclass(frozen=True)
class HistoryApi:
    """The live API.  Runs on executors, which must reach ``url``."""

    url: str
    token: str
    fields: tuple[str, ...] = tuple(name.upper() for name in METRIC_NAMES)
    timeout: float = 300.0
    pause: float = 5.0  # seconds before a repeated request

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def query(self, request: dict) -> str:
        """All devices of one workspace, with their raw entries of one hour."""
        start, end = (request[c].isoformat() for c in ("window_start", "window_end"))
        fields = json.dumps([str(f) for f in self.fields])
        return QUERY % (json.dumps(request["workspace_id"]), json.dumps(fields), json.dumps(start), json.dumps(end))

    def send(self, request: dict, attempt: int) -> str | None:
        """The answer's text, or None without one."""
        if attempt > 1:
            time.sleep(self.pause)
        headers = {"Authorization": f"Token {self.token}", "Content-Type": "application/json"}
        call = urllib.request.Request(self.url, json.dumps({"query": self.query(request)}).encode(), headers)
        try:
            with urllib.request.urlopen(call, timeout=self.timeout) as answer:
                return answer.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.read().decode("utf-8", "replace")
        except OSError:
            return None


@dataclass(frozen=True)
class SavedResponses:
    """Answers each attempt with the next saved body for its workspace and
    hour, in the order they were fetched; the last one answers all further
    attempts."""

    responses: DataFrame

    def __reduce__(self):  # tasks need no more than the column that prepare() adds
        return SavedResponses, (None,)

    def prepare(self, requests: DataFrame) -> DataFrame:
        fetched = F.sort_array(F.collect_list(F.struct("fetched_at", "response_id", "body")))
        saved = self.responses.groupBy("workspace_id", "window_start").agg(fetched.alias("saved"))
        saved = saved.withColumn("saved", F.transform("saved", lambda r: r["body"]))
        return requests.join(saved, ["workspace_id", "window_start"], "left")

    def send(self, request: dict, attempt: int) -> str | None:
        saved = request["saved"] or [None]
        return saved[min(attempt, len(saved)) - 1]


def is_history(body: str | None) -> bool:
    """Whether an answer is JSON with a ``data.allDevices`` array."""
    try:
        return isinstance(json.loads(body or "")["data"]["allDevices"], list)
    except (ValueError, KeyError, TypeError):
        return False


def hourly_requests(workspaces: DataFrame, start: str, end: str) -> DataFrame:
    """One request per distinct ``workspace_id`` and hour from ``start`` up to
    ``end``."""
    hour = F.expr("INTERVAL 1 HOUR")
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp") - hour
    hours = F.when(first <= last, F.sequence(first, last, hour))
    requests = workspaces.select("workspace_id").distinct().select("workspace_id", F.explode(hours).alias("window_start"))
    return requests.withColumn("window_end", F.col("window_start") + hour)


def fetch(requests: DataFrame, api, at_once: int = 8, attempts: int = 2) -> DataFrame:
    """Send every request (``workspace_id``, ``window_start``, ``window_end``)
    and return it with ``attempts``, ``succeeded`` and ``body``, the last
    answer as it came.

    Requests are dealt to ``at_once`` tasks that each send one after the
    other.  An attempt that brings no usable answer is repeated until there
    have been ``attempts``.  Each evaluation of the result fetches anew, so
    save it before using it twice.
    """
    columns = ["workspace_id", "window_start", "window_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                request, attempt, body = row.to_pylist()[0], 0, None
                while attempt < attempts and (not attempt or not is_history(body)):
                    attempt += 1
                    body = api.send(request, attempt)
                result = [pa.array([attempt], pa.int32()), pa.array([is_history(body)]), pa.array([body], pa.string())]
                yield pa.RecordBatch.from_arrays([row.column(c) for c in columns] + result, [*columns, "attempts", "succeeded", "body"])

    dealt = api.prepare(requests).repartition(at_once, "workspace_id", "window_start")
    return dealt.mapInArrow(run, "workspace_id string, window_start timestamp, window_end timestamp, attempts int, succeeded boolean, body string")
