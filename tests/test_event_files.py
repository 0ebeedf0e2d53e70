"""Tests for reading, converting and publishing event files. The malformed lines are synthetic."""

import csv
import gzip
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from staylens.plans.ingest.flat_events import store_in_time_order
from staylens.schema import BASE_FIELDS, EVENT_FIELDS
from staylens.session import temporary_settings
from staylens.sources.csv_files import read_csv_records
from tests.support import at, lines, rows

ANCHOR = at("10:00")


def make_csv_line(**fields: str) -> str:
    return ",".join(fields.get(name, "") for name in EVENT_FIELDS)


def test_reads_multiline_csv_records_across_input_splits(spark, tmp_path, crowded):
    rng, expected = random.Random(0), []
    for name, header in (
        ("a", ["event_type", "x"]),
        ("b", ["two\nlines", "event_type", "y"]),
    ):
        records = [
            ["".join(rng.choices('a,"\n\r é', k=rng.randrange(5))) for _ in header]
            for _ in range(400)
        ]
        with (tmp_path / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows([header, *records])
        expected += [(header, record) for record in records]
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert rows(
            read_csv_records(spark, str(tmp_path), EVENT_FIELDS), "header", "cells"
        ) == sorted(expected)


def test_events_are_globally_sorted_across_output_files(spark, awkward_dir, tmp_path):
    store_in_time_order(
        spark.read.parquet(f"{awkward_dir}/csv_lines.parquet"),
        str(tmp_path / "ordered"),
    )
    files = sorted((tmp_path / "ordered").glob("*.parquet"))
    positions = [
        position
        for path in files
        for position in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, len(positions) + 1))
