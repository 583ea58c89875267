"""Fetching history, hour by hour.  All responses are made up."""

import datetime as dt
import json
import os
import time
from airlake.sources.fetch import HistoryApi, fetch, hourly_requests, is_history
from inputs import DEV1, ERROR_BODY, history_body

H = [dt.datetime(2021, 10, 1, n) for n in range(4)]
GOOD, OTHER = history_body([(DEV1, "s", "n", None)]), history_body([])


def test_few_requests_run_at_once(spark, tmp_path):
    folder = str(tmp_path)

    class Slow:
        def prepare(self, requests):
            return requests

        def send(self, request, attempt):
            name = f"{folder}/{request['window_start'].timestamp()}"
            open(name, "w").close()
            busy = len(os.listdir(folder))
            time.sleep(0.01)
            os.rename(name, f"{folder}-done-{os.path.basename(name)}")
            return json.dumps({"data": {"allDevices": []}, "busy": busy})

    requests = hourly_requests(spark.createDataFrame([("ws",)], "workspace_id string"), "2021-10-01", "2021-10-04")
    busy = [json.loads(r.body)["busy"] for r in fetch(requests, Slow(), at_once=3).collect()]
    assert len(busy) == 72 and max(busy) <= 3


def test_a_request_asks_for_all_devices_of_one_hour():
    request = {"workspace_id": 'w"1', "window_start": H[0], "window_end": H[1]}
    query = HistoryApi("https://example.org", "made-up", fields=("CO2",)).query(request)
    assert 'allDevices(inWorkspace: "w\\"1")' in query and 'resolution: "raw"' in query
    assert 'timerangestart: "2021-10-01T00:00:00"' in query and 'timerangeend: "2021-10-01T01:00:00"' in query


def test_answers_must_list_devices():
    assert is_history(GOOD) and is_history(OTHER)
    assert not any(map(is_history, [None, "", "[]", "{}", ERROR_BODY, GOOD + "x", '{"data": {"allDevices": {}}}']))
