"""Snapshots of a service are whole or fail. The service is made up."""

import sys

import pytest
from pyspark import cloudpickle

from meteoloom.plans.snapshot import IncompleteSnapshot, read_snapshot

cloudpickle.register_pickle_by_value(sys.modules[__name__])   # executors cannot import this module


class TwoPagesOfThings:
    """Fails the second page of Things ``failures`` times in each task."""

    def __init__(self, failures):
        self.left = failures

    def get_json(self, url):
        if url.endswith("/Things"):
            return 200, {"value": [{"@iot.id": 1, "name": "a"}], "@iot.nextLink": "svc/Things?$skip=1"}
        if url.endswith("$skip=1"):
            self.left -= 1
            return (503, None) if self.left >= 0 else (200, {"value": [{"@iot.id": 2, "name": "b"}]})
        return 200, {"value": []}


def test_a_page_that_fails_for_good_fails_the_snapshot(spark):
    snapshot = read_snapshot(spark, "svc", TwoPagesOfThings(2), partitions=2)
    assert sorted(row.iot_id for row in snapshot.entities.collect()) == [1, 2]
    with pytest.raises(IncompleteSnapshot, match="svc/Things, page 1: status 503"):
        read_snapshot(spark, "svc", TwoPagesOfThings(3), partitions=2)
