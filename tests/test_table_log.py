"""Interval-sweep log analytics against a brute-force replay of a made-up log."""

from __future__ import annotations

import datetime as dt
import random

from orderlake.operators import table_log

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _made_up_log(seed: int):
    """A random log: adds, removes, re-adds, a failed commit and repeated rows."""
    rnd = random.Random(seed)
    commits, files, live = [], [], {}
    log_id = 0
    for version in range(12):
        cid = 100 + version
        op = rnd.choice(["WRITE", "UPDATE", "DELETE", "OPTIMIZE", "VACUUM"])
        commits.append((cid, 1, "t", version, T0 + dt.timedelta(hours=version), op,
                        {"zOrderBy": "[]"} if op == "OPTIMIZE" else {}))
        if op == "VACUUM":
            continue
        for path in list(live):
            if rnd.random() < 0.3:
                log_id += 1
                files.append((log_id, cid, 1, version, "remove", path) + live.pop(path))
        for _ in range(rnd.randint(0, 4)):
            path = f"p{rnd.randint(0, 15)}"
            if path in live:
                continue
            meta = (rnd.choice(["US", "IN"]), dt.date(2024, 1, rnd.randint(1, 3)),
                    rnd.randint(1, 9), rnd.randint(10, 99))
            live[path] = meta
            log_id += 1
            files.append((log_id, cid, 1, version, "add", path) + meta)
    files.append((999, 555, 1, 3, "add", "orphan") + ("US", dt.date(2024, 1, 1), 1, 1))
    files += files[:3]
    commits += commits[:2]
    return commits, files


def _frames(spark, seed):
    commits, files = _made_up_log(seed)
    c = spark.createDataFrame(commits, "commit_id long, table_id long, table_name string, "
                              "version long, committed_at timestamp, operation string, "
                              "operation_parameters map<string,string>")
    f = spark.createDataFrame(files, "log_id long, commit_id long, table_id long, version long, "
                              "action string, path string, country string, order_date date, "
                              "num_records long, size_bytes long")
    return commits, files, c, f


def _replay(commits, files, version):
    committed = {c[0] for c in commits}
    last = {}
    for row in sorted(set(files), key=lambda r: (r[3], r[0])):
        if row[1] in committed and row[3] <= version:
            last[row[5]] = row
    return {p: r for p, r in last.items() if r[4] == "add"}


def test_version_stats_equal_replay(spark):
    for seed in range(3):
        commits, files, c, f = _frames(spark, seed)
        got = {r["version"]: r for r in table_log.version_file_stats(f, c).collect()}
        for v in {x[3] for x in commits}:
            live = _replay(commits, files, v)
            assert got[v]["files"] == len(live), (seed, v)
            assert got[v]["records"] == sum(r[8] for r in live.values())
            assert got[v]["size_bytes"] == sum(r[9] for r in live.values())
            assert got[v]["partitions"] == len({(r[6], r[7]) for r in live.values()})


def test_orphans_and_current_partitions(spark):
    commits, files, c, f = _frames(spark, 7)
    assert [r["path"] for r in table_log.orphan_files(f, c).collect()] == ["orphan"]
    current = max(x[3] for x in commits)
    live = _replay(commits, files, current)
    got = {(r["country"], r["order_date"]) for r in table_log.list_partitions(f, c).collect()}
    assert got == {(r[6], r[7]) for r in live.values()}
