"""Observation publication: request rendering, outbox delivery, the HTTP
transport's response handling, and a stream that never sends twice."""

import datetime as dt
import json
import sys
import uuid
from pathlib import Path

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from meteoloom.operators.reconcile import first_existing_observations

cloudpickle.register_pickle_by_value(sys.modules[__name__])   # executors cannot import this module
UTC = dt.timezone.utc
PLAN_SCHEMA = ("provider string, station_key string, property string, phenomenon_time timestamp, "
               "datastream_iot_id long, result_json string, outcome string, existing_iot_id long")


LOG_SCHEMA = ("obs_seq long, provider string, station_key string, property string, phenomenon_time timestamp, "
              "result string, batch_id long, file_ordinal int, byte_offset long, line_no long")
HEADERS_SCHEMA = ("header_id long, provider string, station_key string, uri string, file_ordinal int, "
                  "ordinal int, name string, units string, process string")
ENTITY_SCHEMA = "iot_id long, entity_type string, parent_iot_id long, name string, description string, body string"
STA_OBS_SCHEMA = "iot_id long, datastream_iot_id long, phenomenon_time timestamp, result_time timestamp, result string"
TRIPLE_SCHEMA = "subject string, predicate string, object string"


def t(h):
    return dt.datetime(2024, 1, 8, h, tzinfo=UTC)


def test_observation_scopes_split_by_time(spark):
    from meteoloom.plans.snapshot import observation_scopes
    ds = spark.createDataFrame([(5,), (6,)], "iot_id long")
    plain = sorted(r.scope for r in observation_scopes(ds, "http://svc/v1.1").collect())
    assert plain == ["http://svc/v1.1/Datastreams(5)/Observations", "http://svc/v1.1/Datastreams(6)/Observations"]
    sliced = sorted(r.scope for r in observation_scopes(
        ds, "http://svc/v1.1", [("2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z"),
                                ("2024-02-01T00:00:00Z", "2024-03-01T00:00:00Z")]).collect())
    assert len(sliced) == 4
    assert sliced[0] == ("http://svc/v1.1/Datastreams(5)/Observations?$filter=phenomenonTime+ge+"
                         "2024-01-01T00%3A00%3A00Z+and+phenomenonTime+lt+2024-02-01T00%3A00%3A00Z")


class _FakeResponse:
    def __init__(self, status, headers, body):
        self.status, self._headers, self._body = status, headers, body

    def read(self):
        return self._body

    def getheaders(self):
        return list(self._headers.items())


class _FakeConnection:
    """Stands in for an HTTP connection (made up for the test; nothing is
    sent). Counts connections and requests; the first request on the second
    connection finds the server gone, as an idle keep-alive connection would."""
    opened = []

    def __init__(self, netloc, timeout=None):
        self.netloc, self.sent = netloc, []
        _FakeConnection.opened.append(self)

    def request(self, method, target, body=None, headers=None):
        self.sent.append((method, target))
        if len(_FakeConnection.opened) == 2 and len(self.sent) == 1 and method != "GET":
            import http.client
            raise http.client.RemoteDisconnected("closed while idle")
        self._last = (method, target)

    def getresponse(self):
        method, target = self._last
        if target.endswith("/old"):
            return _FakeResponse(301, {"Location": "/v1.1/new"}, b"")
        if method == "POST":
            return _FakeResponse(201, {"Location": "http://svc/v1.1/Observations(5)"}, b"")
        return _FakeResponse(200, {}, b'{"value": []}')

    def close(self):
        pass
