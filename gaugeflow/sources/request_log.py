"""Answers of the observation service, stored one by one as they arrive.

Each answer is a small JSON file of its own, written by the task that got it.
A run that stops loses at most the call under way, and the next run asks only
for what no earlier one got.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.sources.files import file_names

#: Sends a request body; returns status, text and error.
Transport = Callable[[str], tuple[int | None, str | None, str | None]]

#: What tells requests apart.
REQUEST_KEY = ("station_code", "grootheid", "period_begin", "period_end")
ANSWER_SCHEMA = ("station_code string, grootheid string, period_begin string, period_end string, fetched_at timestamp, "
                 "http_status int, error string, body string")


def read_answers(spark: SparkSession, log: str) -> DataFrame:
    """All stored answers, failures included; a log that nothing was written to yet has none."""
    written = any(name.endswith(".json") for name in file_names(spark, log))
    return spark.read.schema(ANSWER_SCHEMA).json(log) if written else spark.createDataFrame([], ANSWER_SCHEMA)


def _sender(transport: Transport, pause_s: float, log: str, run: str):
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, folder = FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", log))
        system.create_dir(folder)
        for batch in batches:
            for request in batch.to_dict("records"):
                name = f"{request.pop('request_hash')}-{run}"
                if system.get_file_info(f"{folder}/{name}.json").is_file:  # asked before this task was started again
                    continue
                status, text, error = transport(request.pop("request_body"))
                answer = {**request, "fetched_at": dt.datetime.now(dt.timezone.utc).isoformat(), "http_status": status,
                          "error": error, "body": text}
                with system.open_output_stream(f"{folder}/.{name}") as file:
                    file.write(json.dumps(answer).encode())
                system.move(f"{folder}/.{name}", f"{folder}/{name}.json")
                yield pd.DataFrame({"asked": [1]})
                time.sleep(pause_s)
    return send


def ask(requests: DataFrame, log: str, transport: Transport, pause_s: float, parallelism: int = 1) -> int:
    """Send every request through ``transport`` and store its answer; returns how many were sent.

    ``requests`` carries the request key and ``request_body``.  ``parallelism`` tasks send at the same time, each
    pausing so that all together keep to one call per ``pause_s``.  A failed call is stored too, and the others go on.
    """
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    named = requests.select(*REQUEST_KEY, "request_body", F.sha2(F.to_json(F.struct(*REQUEST_KEY)), 256).alias("request_hash"))
    sent = named.repartition(parallelism).mapInPandas(_sender(transport, pause_s * parallelism, log, run), "asked long")
    return sent.count()
