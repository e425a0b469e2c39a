import datetime as dt
import random

import pytest

from fleetlens.plans import restores
from tests.oracle import assert_matches

T = dt.datetime(2024, 3, 25, 12)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [(restores.run_restore_plan, restores.RESTORE_PLAN_SQL), (restores.run_restored_copy_lag, restores.RESTORED_COPY_LAG_SQL)])
def test_matches_sql(spark, request, folder, run, sql):
    root = request.getfixturevalue(folder)
    assert assert_matches(run(spark, root), root, sql) > 0


def plain_plan(backups):
    """The rule as a loop over one database's backups."""
    done = [b for b in backups if b["finished_at"] <= T]
    newest = lambda found: max(found, key=lambda b: (b["finished_at"], b["backup_id"]), default=None)
    full = newest([b for b in done if b["kind"] == "D" and not b["is_copy_only"]])
    if full is None:
        return []
    steps = [full]
    differential = newest([b for b in done if b["kind"] == "I" and b["base_uuid"] == full["backup_uuid"]])
    if differential:
        steps.append(differential)
    reached, reaches = steps[-1]["last_lsn"], False
    for log in sorted((b for b in backups if b["kind"] == "L"), key=lambda b: (b["first_lsn"], b["backup_id"])):
        if log["last_lsn"] <= reached:
            continue
        if log["first_lsn"] > reached:
            break
        steps.append(log)
        reached = log["last_lsn"]
        if log["started_at"] >= T:
            reaches = True
            break
    return [(i + 1, b["backup_id"], reaches) for i, b in enumerate(steps)]


def test_random_chains_with_gaps_overlaps_and_ties(spark):
    rng, rows, number = random.Random(5), [], 0
    for database in range(120):
        at, start = 100, T - dt.timedelta(hours=rng.randrange(4, 20))
        for i in range(rng.randrange(1, 25)):
            number += 1
            first = at + rng.choice([0, 0, 0, 0, -2, -5, 3 if rng.random() < 0.3 else 0])
            last = first + rng.randrange(0, 6)
            kind = "D" if i == 0 and database % 9 else rng.choice("LLLLLLLID")
            began = start + dt.timedelta(hours=i + rng.choice([0, 0, -1]))
            rows.append(dict(server_id=1, database_name=f"d{database}", backup_id=number, kind=kind, is_copy_only=kind == "D" and rng.random() < 0.2,
                             backup_uuid=f"u{database}-{i}", base_uuid=f"u{database}-{rng.randrange(2)}" if kind == "I" else None,
                             started_at=began, finished_at=began + dt.timedelta(minutes=rng.choice([5, 60])), first_lsn=first, last_lsn=last, devices=[f"x{number}"]))
            at = max(at, last)
    schema = "server_id bigint, database_name string, backup_id bigint, kind string, is_copy_only boolean, backup_uuid string, base_uuid string, started_at timestamp_ntz, finished_at timestamp_ntz, first_lsn bigint, last_lsn bigint, devices array<string>"
    names = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows + rows[:50]], schema)
    df = df.withColumns({c: df[c].cast("decimal(25,0)") for c in ("first_lsn", "last_lsn")})
    got = {}
    for r in restores.restore_plan(df).orderBy("step").collect():
        got.setdefault(r.database_name, []).append((r.step, r.backup_id, r.reaches_target))
    want = {f"d{d}": plan for d in range(120) if (plan := plain_plan([r for r in rows if r["database_name"] == f"d{d}"]))}
    assert got == want
    assert {reaches for plan in want.values() for *_, reaches in plan} == {True, False} and max(map(len, want.values())) > 6


def test_restore_history_names_source_and_target(spark):
    entry = "array<struct<restore_id:bigint,restored_at:timestamp_ntz,database_name:string,user_name:string,restore_type:string,backup_id:bigint,destination_files:array<string>>>"
    listed = [(1, T, "copy", "ann", "D", 10, ["d.mdf"]), (1, T, "copy", "ann", "D", 10, ["d.mdf"]), (2, T + dt.timedelta(1), "copy", "bob", "V", 99, ["e.mdf", "f.ldf"])]
    export = spark.createDataFrame([(7, listed), (8, None)], f"server_id bigint, restores {entry}")
    sets = spark.createDataFrame([(7, "sales", 10, T, ["a", "b"]), (8, "other", 99, T, ["c"])], "server_id bigint, database_name string, backup_id bigint, finished_at timestamp_ntz, devices array<string>")
    got = [tuple(r) for r in restores.restore_history(export, sets).select("restore_id", "user_name", "restore_kind", "source_database", "from_devices", "to_files").collect()]
    assert got == [(2, "bob", "V", None, None, ["e.mdf", "f.ldf"]), (1, "ann", "Database", "sales", ["a", "b"], ["d.mdf"])]
