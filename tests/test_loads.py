"""Loads that go on from earlier ones give what one load of everything gives."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from switchboard.operators import scd2
from switchboard.operators.scd2 import DimensionSpec
from switchboard.sources import landing as L

from test_scd2 import SPEC, _records, brute_force

FILES = "file_path string, entity string, modified_at timestamp, length long, content binary"


def landing_file(org, entity, day, records, copy=""):
    """A made-up landing file of JSON lines; a text among the records is kept as it is."""
    content = "".join((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in records).encode()
    return (f"landing/{org}/{entity}_data/{entity}_data_{day}{copy}.json", entity, dt.datetime.fromisoformat(day), len(content), content)


def client(i, name, org=1):
    return {"client_id": i, "organisation_id": org, "client_first_name": name, "client_last_name": None,
            "client_language": None, "client_email": None, "client_mobile": None}


def client_files():
    first = [client(1, "Ann"), client(2, "Bo"), client(3, "Cy")]
    return [
        landing_file("org1", "client", "2024-01-05T08:00", first),
        landing_file("org1", "client", "2024-01-05T09:00", first, "_copy1"),
        landing_file("org1", "client", "2024-01-20T08:00", [client(1, "Anne"), client(1, "Anna"), "{cut off"]),
        landing_file("org2", "client", "2024-02-01T08:00", [client(9, "Di", 2), client(2, "Bob")]),
        landing_file("org1", "client", "2024-02-01T08:00", []),
        landing_file("org1", "client", "2024-03-01T08:00", first, "_copy2"),  # seen before: not applied
        landing_file("org1", "client", "2024-03-02T08:00", [client(1, "Ann"), client(4, "Ed"), client(3, "Cy")]),
    ]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("ends", [["d4"], ["d1", "d4"], ["d2", "d3", "d4"], ["d1", "d2", "d3", "d4"]])
def test_replay_in_any_number_of_calls(spark, ends):
    active = spark.createDataFrame([], SPEC.schema)
    closed, begin, top = [], "", 0
    for end in ends:
        part = _records(spark).where((F.col("file_path") > begin) & (F.col("file_path") <= end))
        versions = rows(scd2.replay_onto(active, part, SPEC, top))
        closed += [v for v in versions if v[4] == 0]
        active = spark.createDataFrame([v for v in versions if v[4] == 1], SPEC.schema)
        top, begin = max([top, *(v[0] for v in versions)]), end
    assert sorted(closed + rows(active)) == brute_force()
