"""Shared fixtures: one local Spark session, test-data folders and page builders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from podium.sources.schemas import LANDING_SCHEMA


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="podium-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (SparkSession.builder.master("local[*]").appName("podium-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    session = builder.config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale-factor folders")
    return path


T1 = dt.datetime(2026, 3, 1)
T2 = dt.datetime(2026, 3, 2)


def entry(cid, region, rank, score, scores, name=None, age="29", division="1", **extra):
    """One leaderboard entry; `cid` None leaves the competitorId key out.
    Names and numbers are made up for the tests."""
    entrant = {"competitorName": f" Athlete {cid} " if name is None else name,
               "firstName": "First", "lastName": "Last", "gender": " m", "age": age,
               "height": "178 cm", "weight": "84 kg", "status": "ACT", "teamCaptain": "0",
               "profilePicS3key": "", "affiliateId": "None", "affiliateName": " ",
               "regionId": str(region), "regionName": "North", "countryOfOriginCode": "CA",
               "countryOfOriginName": "Canada", "divisionId": division}
    if cid is not None:
        entrant["competitorId"] = cid
    entrant.update(extra.pop("entrant", {}))
    row = {"entrant": entrant, "overallRank": str(rank), "overallScore": str(score),
           "nextStage": "", "ui": {"countryChampion": True, "highlight": False},
           "scores": [{"ordinal": o, "rank": str(r), "score": "100", "scoreDisplay": "7:30",
                       "time": 450, "scoreIdentifier": f"s-{cid}-{o}", "judge": "Sam",
                       "judge_user_id": "77", "heat": "", "lane": "", "affiliate": "Gym",
                       "valid": "1", "video": "0", "scaled": "0", "breakdown": "",
                       "mobileScoreDisplay": ""} for o, r in scores]}
    row.update(extra)
    return row


def page_row(run_id, year, division, page, entries, load_ts=T1, scaled=0, region=0, payload=None):
    text = payload if payload is not None else json.dumps({"leaderboardRows": entries})
    return (run_id, year, division, scaled, region, page, text, load_ts)


def golden_rows(load_ts=T1):
    """Three pages of 2025 (scaled 0, region 0): division 1 pages 1-2 and division 2 page 1."""
    return [
        page_row("run-1", 2025, 1, 1, [entry("101", 1, 1, 3, [(1, 1), (2, 2)]),
                                       entry("102", 1, 2, 4, [(1, 3), (2, 1)])], load_ts),
        page_row("run-1", 2025, 1, 2, [entry("102", 1, 2, 4, [(1, 3), (2, 1)]),
                                       entry("103", 1, 3, 14, [(1, 2), (2, 12)]),
                                       entry("104", 1, 4, 30, []),
                                       entry(None, 9, 5, 40, [(3, 1)])], load_ts),
        page_row("run-1", 2025, 2, 1, [entry("201", 2, 1, 2, [(1, 1), (2, 1)], division="2")],
                 load_ts),
    ]


def landing_df(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)
