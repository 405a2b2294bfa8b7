"""Hours and clashes of instructors on small made-up timetables."""

import datetime as dt
import random
from collections import Counter
from itertools import product

from classbook.operators.teaching import instructor_clashes, instructor_hours, taught_classes

H = 3600


def tables(spark, entries, slots=None, staff=None, profiles=None, active=True):
    """Entries as (id, day, start, end, date, isRepeat); by default each is one slot at studio 7, taught by user 1."""
    slots = slots or [(e[0] * 10, e[0], 7) for e in entries]
    return [spark.createDataFrame(*t) for t in (
        ([(i, 5, *rest) for i, *rest in entries], "scheduleMainId BIGINT, eventId BIGINT, day INT, startTime INT, endTime INT, selectedDate DATE, isRepeat BOOLEAN"),
        ([(5, active), (6, True)], "eventId BIGINT, isActive BOOLEAN"),
        (slots, "scheduleLocationId BIGINT, scheduleMainId BIGINT, locationId BIGINT"),
        (staff or [(s[0], 1, None) for s in slots], "scheduleLocationId BIGINT, profileId BIGINT, altProfileId BIGINT"),
        (profiles or [(1, 1)], "profileId BIGINT, userId BIGINT"))]


def test_hours_of_weekly_single_and_late_classes(spark):
    june = dt.date(2025, 6, 4)
    entries = [(1, 3, 9 * H, 10 * H, None, True),      # Wednesdays: 4, 11, 18 and 25 June
               (2, 3, 23 * H, H, dt.date(2020, 1, 1), True),   # until one o'clock the next day
               (3, 1, 9 * H, 9 * H + 1800, june, False),   # on its own date, whatever the weekday
               (4, 3, 9 * H, 10 * H, june, None), (5, 3, None, H, june, True), (6, None, H, H, None, True),
               (7, 3, H, 2 * H, dt.date(2025, 7, 1), False)]
    taught = taught_classes(*tables(spark, entries), "2025-06-01", "2025-06-30")
    assert [tuple(r) for r in instructor_hours(taught).collect()] == [(1, 7, 9, 12.5)]
    assert taught_classes(*tables(spark, entries, active=None), "2025-06-01", "2025-06-30").isEmpty()
    assert taught_classes(*tables(spark, entries), "2025-06-05", "2025-06-10").isEmpty()


def test_who_teaches_a_slot(spark):
    slots = [(10, 1, 7), (11, 1, 7), (12, 1, None)]
    staff = [(10, 1, 9), (10, 1, 9), (10, 2, None), (10, 3, None), (11, 3, 1), (12, 1, None), (99, 1, None)]
    taught = taught_classes(*tables(spark, [(1, 0, 0, H, None, True)], slots, staff, [(1, 1), (2, 1), (3, 2), (9, 9)]),
                            "2025-06-01", "2025-06-07")
    assert sorted((map(tuple, instructor_hours(taught).collect())), key=str) == [(1, 7, 1, 1.0), (1, None, 1, 1.0), (2, 7, 2, 2.0)]


def test_touching_and_overnight_classes(spark):
    entries = [(1, 1, 9 * H, 10 * H, None, True), (2, 1, 10 * H, 11 * H, None, True),   # touching
               (3, 2, 23 * H, 2 * H, None, True), (4, 3, H, 3 * H, None, True),         # across midnight
               (5, 6, 23 * H, 2 * H, None, True), (6, 0, H, 3 * H, None, True)]         # the next week isn't in the period
    taught = taught_classes(*tables(spark, entries), "2025-06-15", "2025-06-21")
    assert sorted((r.scheduleMainId, r.clashes) for r in instructor_clashes(taught).collect()) == [(3, 1), (4, 1)]


def test_clashes_match_comparing_all_pairs(spark):
    """Many classes at the same moments, some without length, and studios that an entry names twice."""
    rnd = random.Random(3)
    entries = [(i, rnd.randint(0, 6), rnd.choice([0, 1, 2, 22, 23]) * H, rnd.choice([0, 1, 2, 3, 23]) * H, None, True) for i in range(60)]
    slots = [(i * 10 + k, i, rnd.choice([7, 8, None])) for i in range(60) for k in range(rnd.randint(1, 3))]
    staff = [(s, rnd.choice([1, 2]), None) for s, *_ in slots]
    taught = taught_classes(*tables(spark, entries, slots, staff, [(1, 1), (2, 2)]), "2025-06-15", "2025-06-21")
    by_id, teacher = {e[0]: e for e in entries}, {s: p for s, p, _ in staff}
    classes = []
    for slot, entry, studio in slots:
        _, day, start, end, *_ = by_id[entry]
        if studio:
            begins = day * 24 * H + start
            classes.append((teacher[slot], slot, entry, studio, begins, begins + (end - start if end >= start else end - start + 24 * H)))
    want = Counter(a[1] for a, b in product(classes, classes)
                   if a[0] == b[0] and a[4] < b[5] and b[4] < a[5] and a[2:4] != b[2:4])
    assert {r.scheduleLocationId: r.clashes for r in instructor_clashes(taught).collect()} == want
