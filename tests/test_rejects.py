"""What jobs leave out is stored apart, with the reason."""

import uuid

import pytest

from meteoloom.plans import jobs

REASONS = {
    "keep_known_properties": {"no matching channel"},
    "build_locations": None,
    "hobo_readings": None,
    "swob_requests": {"unknown station type"},
    "enrich_from_registry": {"no registry row"},
    "discover_bulletin_metadata": {"no registry row"},
    "file_manifest": None,
    "ingest_logger_observations": {"unparsable time"},
    "ingest_bulletin_observations": {"malformed bulletin"},
    "ingest_mixed_providers": None,
}


@pytest.mark.parametrize("name", sorted(REASONS))
def test_left_out_rows_have_a_reason(spark, odd_root, scratch, name):
    path = f"{scratch}/{uuid.uuid4().hex}"
    getattr(jobs, name)(spark, odd_root, rejects=path)
    found = {row.reason for row in spark.read.parquet(path).select("reason").distinct().collect()}
    assert None not in found and (REASONS[name] is None or found <= REASONS[name])
