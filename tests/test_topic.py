"""The history as a partitioned topic, against the messages it was made from."""

from collections import Counter, defaultdict

import pytest

from frames import data_dir
from hoverpoint.plans import jobs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_topic_keeps_devices_together_and_offsets_gapless(spark, name, tmp_path):
    folder = data_dir(name)
    rows = jobs.history_topic_job(spark, folder, str(tmp_path)).collect()
    sent = jobs.history_replay_job(spark, folder).collect()
    text = lambda r: (r.key, *map(float, r.value.split(",")), r.send_epoch)
    assert Counter((r.key, r.lon, r.lat, int(r.timestamp.timestamp())) for r in rows) == Counter(map(text, sent))
    partitions, devices = defaultdict(list), defaultdict(set)
    for r in rows:
        partitions[r.partition].append((r.offset, r.timestamp))
        devices[r.key].add(r.partition)
    assert set(partitions) == set(range(4)) and all(len(p) == 1 for k, p in devices.items() if k is not None)
    for found in partitions.values():
        offsets, times = zip(*sorted(found))
        assert offsets == tuple(range(len(found))) and list(times) == sorted(times)
        assert len(found) <= len(rows) / 2
    again = {r.key: r.partition for r in jobs.history_topic_job(spark, folder).collect()}
    assert all(again[k] in p for k, p in devices.items() if k is not None)
