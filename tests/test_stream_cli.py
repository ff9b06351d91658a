"""Every stream job starts from the command line and processes a landed feed once."""

from __future__ import annotations

import os

import pytest

from flowcase.schemas import AUDIT_FEED, BROWSER_FEED
from flowcase.sources import read_table
from flowcase.streaming.__main__ import AUDIT_JOBS, BROWSER_JOBS, MESSAGE_JOBS
from flowcase.streaming.__main__ import main as stream_cli
from tests.streamkit import Landing

JOBS = sorted([*AUDIT_JOBS, *BROWSER_JOBS, *MESSAGE_JOBS, "window-join"])


@pytest.mark.parametrize("job", JOBS)
def test_stream_job_runs_once(spark, data_root, scratch, job):
    base = os.path.join(data_root, "sf0.001")
    browser = job in BROWSER_JOBS
    land = Landing(spark, scratch, BROWSER_FEED if browser else AUDIT_FEED)
    land.drop_feed(read_table(spark, base, "browser_feed" if browser else "audit_feed"), 2)
    out = os.path.join(scratch, "out")
    stream_cli([job, "--landing", land.folder, "--out", out, "--checkpoint", os.path.join(scratch, "ck"),
                "--once", "--max-files", "1"])
    written = [f for _, _, files in os.walk(out) for f in files if not f.startswith((".", "_"))]
    assert written, f"{job} wrote nothing"
