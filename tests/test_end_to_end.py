"""A full refresh from raw files on disk, for each warehouse flavour, with a rerun."""

import json
import os
import shutil

import pytest

from encore.__main__ import main
from encore.sources.tables import Warehouse

T0 = 1_541_106_106_796  # 2018-11-01 21:01:46 UTC


def write_inputs(base):
    # Invented listeners and songs for the test; conflict-free so every check passes.
    logs, songs = f"{base}/log_data", f"{base}/song_data"
    os.makedirs(logs)
    os.makedirs(f"{songs}/A/A/A")
    os.makedirs(f"{songs}/A/C/A")
    plays = []
    for i in range(6):
        plays.append({"artist": "Band", "auth": "Logged In", "firstName": f"U{i % 3}", "gender": "F",
                      "itemInSession": i, "lastName": "L", "length": 200.4, "level": "paid",
                      "location": "Town, ST", "method": "PUT", "page": "NextSong", "registration": 1.5e12,
                      "sessionId": 100 + i, "song": "Tune" if i % 2 else "Other", "status": 200,
                      "ts": T0 + i * 1000, "userAgent": "\"agent\"", "userId": str(i % 3 + 1)})
    home = dict(plays[0], page="Home", song=None, artist=None, length=None)
    with open(f"{logs}/2018-11-01-events.json", "w") as fh:
        fh.write("\n".join(json.dumps(p) for p in plays[:3] + [home]) + "\n")
    with open(f"{logs}/2018-11-02-events.json", "w") as fh:
        fh.write("\n".join(json.dumps(p) for p in plays[3:]) + "\n{broken\n")
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": 10.5, "artist_longitude": -2.5,
            "artist_location": "Town", "artist_name": "Band", "song_id": "SO1", "title": "Tune",
            "duration": 199.6, "year": 2001}
    with open(f"{songs}/A/A/A/TR1.json", "w") as fh:
        fh.write(json.dumps(song))
    with open(f"{songs}/A/C/A/TR2.json", "w") as fh:   # outside the default folders
        fh.write(json.dumps(dict(song, song_id="SO2")))
    return logs, songs


@pytest.mark.parametrize("variant", ["exact", "tolerant", "session_key"])
def test_refresh_and_rerun(spark, scratch_dir, variant):
    logs, songs = write_inputs(scratch_dir)
    root = f"{scratch_dir}/warehouse"
    args = ["refresh", "--logs", logs, "--songs", songs, "--root", root, "--variant", variant]
    assert main(args) == 0
    wh = Warehouse(spark, root)
    fact = sorted(tuple(r) for r in wh.read("songplays").collect())
    assert len(fact) == 6
    assert sum(1 for r in fact if r[4] == "SO1") == 3
    assert wh.read("songs").count() == 1
    assert main(args) == 0
    assert sorted(tuple(r) for r in wh.read("songplays").collect()) == fact


def test_hourly_refresh_opens_new_files_only(spark, scratch_dir):
    logs, songs = write_inputs(scratch_dir)
    root = f"{scratch_dir}/warehouse"
    args = ["refresh", "--logs", logs, "--songs", songs, "--root", root, "--new-files"]
    assert main(args) == 0
    wh = Warehouse(spark, root)
    first = wh.read("songplays").count()
    with open(f"{logs}/2018-11-01-events.json", "a") as fh:   # read already, so it isn't opened again
        fh.write("{broken\n")
    shutil.copy(f"{logs}/2018-11-02-events.json", f"{logs}/2018-11-03-events.json")
    assert main(args) == 0
    assert wh.read("songplays").count() == first + 3
    assert wh.read("staging_events_rejected").count() == 2
