"""Licence snapshots merged into periods, against a plain version that sees all snapshots at once."""

import random
from datetime import date

from afterhours.plans.licence_history import current_history, merge_snapshot
from afterhours.session import run_dir

SNAPSHOT = "objectid long, licensetype string, licensestatus string"


def periods(snapshots):
    """The history, worked out licence by licence from all snapshots in order."""
    days, rows = sorted(snapshots), []
    for licence in {row[0] for layer in snapshots.values() for row in layer}:
        last = None
        for day in days:
            state = next((row[1:] for row in snapshots[day] if row[0] == licence), None)
            if last is not None and state == last[0]:
                continue
            if last is not None:
                rows.append((licence, *last[0], last[1], day))
            last = None if state is None else (state, day)
        if last is not None:
            rows.append((licence, *last[0], last[1], None))
    return sorted(rows, key=str)


def merged(spark, snapshots, order):
    folder = run_dir(spark, "history-test")
    for day in order:
        merge_snapshot(spark.createDataFrame(snapshots[day], SNAPSHOT), day, folder)
    return folder, sorted((tuple(r) for r in current_history(spark, folder)[0].collect()), key=str)


def test_history_does_not_depend_on_the_order_of_snapshots(spark):
    rng = random.Random(5)
    days = [date(2018 + i, 1, 1) for i in range(5)]
    # Licences made up for this test: they change status, vanish, come back or have none.
    snapshots = {day: [(i, "Bar", rng.choice(["Active", "Active", "Closed", None])) for i in range(120) if rng.random() < 0.8] for day in days}
    expected = periods(snapshots)
    assert merged(spark, snapshots, days)[1] == expected
    assert merged(spark, snapshots, [days[i] for i in (3, 0, 4, 2, 0, 1, 3)])[1] == expected


def test_a_corrected_snapshot_replaces_that_of_its_day(spark):
    days = [date(2020, 1, 1), date(2021, 1, 1), date(2022, 1, 1)]
    snapshots = {days[0]: [(1, "Bar", "Active"), (2, "Bar", "Active")], days[1]: [(1, "Bar", "Revoked"), (3, "Bar", "Active")],
                 days[2]: [(1, "Bar", "Active"), (2, "Bar", "Active")]}
    folder, rows = merged(spark, snapshots, days)
    assert rows == periods(snapshots)
    snapshots[days[1]] = [(1, "Bar", "Active"), (2, "Hall", "Active")]
    merge_snapshot(spark.createDataFrame(snapshots[days[1]], SNAPSHOT), days[1], folder)
    history, known = current_history(spark, folder)
    assert sorted((tuple(r) for r in history.collect()), key=str) == periods(snapshots) and known == days
    # An empty layer ends every period.
    snapshots[date(2023, 1, 1)] = []
    merge_snapshot(spark.createDataFrame([], SNAPSHOT), date(2023, 1, 1), folder)
    assert sorted((tuple(r) for r in current_history(spark, folder)[0].collect()), key=str) == periods(snapshots)
