"""Every job runs to completion on tables full of odd values and hostile request bodies.

All rows here are made up for the test: NULLs in most columns, repeated rows,
out-of-range numbers, and request bodies of every wrong JSON type.
"""

import datetime as dt
import json
import os
import tempfile

import pytest

from classbook.operators.changes import upkeep
from classbook.plans.change_jobs import ROUTES
from classbook.plans.registry import jobs
from classbook.schemas import TABLE_DDL

T = dt.datetime(2025, 6, 18, 9, 30)
D = dt.date(2025, 6, 18)
BIG = 2 ** 31 - 1

ODD_VALUES = [None, "", "abc", " 12 ", "12.5", 0, -1, BIG, 2 ** 63 - 1, 1e300, True, False, [], [1, "x", None],
              {"a": None}, "null", "-99", -99, "2025-13-45", "25:99 PM", "new-1"]
FIELDS = ["accountId", "eventId", "existingClassValue", "locationValues", "day", "selectedTime", "duration",
          "isRepeat", "isActive", "createdBy", "selectedDate", "scheduleMainId", "startTime", "endTime",
          "scheduleLocationId", "primaryProfileId", "altProfileId", "userId", "roleId", "role", "passwordHash",
          "accountCode", "accountcode", "name", "email", "phone", "address", "city", "state", "zip",
          "profileSkills", "primaryStudio", "altStudio", "profileDescription", "profileURL", "uploadedFile",
          "reservationCount", "costToAttend", "isReservation", "isCostToAttend", "eventName",
          "existingEventName", "eventDescription", "existingEventDescription", "locationId", "locationName",
          "locationAddress", "locationCity", "locationState", "locationZip", "locationPhone", "locationEmail",
          "memberId", "memberPlanId", "homeLocationId", "firstName", "lastName", "birthday", "signupDate",
          "renewalDate", "attendanceDate", "planCost", "planDescription", "skillName", "roleOrderId", "level",
          "message", "error", "isSuperAdmin", "accountName"]


def hostile_bodies():
    bodies = ["", "null", "[]", "[{}]", '{"a": 1', "{'a': 1}", '{"a": 1} trailing', "{}", '"text"', "42"]
    for i, value in enumerate(ODD_VALUES):
        bodies.append(json.dumps({f: value for f in FIELDS}))
        bodies.append(json.dumps({f: value for j, f in enumerate(FIELDS) if (i + j) % 3 == 0}))
    bodies.append(json.dumps({"level": "error", "message": {"nested": [1, 2]}, "error": {"stack": "a\nb"}}))
    bodies.append(json.dumps({"profileSkills": [{"skillId": "new-1", "skillName": None}, 7, None],
                              "primaryStudio": 3, "altStudio": [1, None], "userId": 1}))
    return bodies


@pytest.fixture(scope="module")
def hostile_dir(spark):
    folder = tempfile.mkdtemp(prefix="hostile-")
    rows = {
        "accounts": [(1, "CODE-1", " Acme\t", None, None, None, None, None, "01234", None, None),
                     (2, "code-1x", None, None, None, None, None, None, None, True, "x")],
        "locations": [(1, 1, "﻿A ", None, None, None, "01234", None, None, True, None, None),
                      (2, 1, None, None, None, None, None, None, None, None, None, None),
                      (3, None, None, None, None, None, None, None, None, False, None, None)],
        "users": [(1, 1, "Ann", "a@x", None, None, None, None, None, None, "h", None, 1, True, None, None),
                  (2, 2, None, None, None, None, None, None, None, None, None, None, None, None, None, None),
                  (3, 99, "Ann", "a@x", None, None, None, None, None, None, None, None, -1, False, None, None)],
        "user_roles": [(1, 1), (1, 5), (1, 5), (2, 99), (3, None), (404, 2)],
        "profiles": [(1, 1, "", None, None, None), (2, 1, "x", "y", "z", [(1, True), (2, False), (None, None)]),
                     (3, 2, None, None, None, [])],
        "class_types": [(1, 1, "Yoga", None, True, None, None, None, True, None, None, T),
                        (2, 1, None, None, None, 5, False, 9.99, None, None, None, None)],
        "schedule_entries": [(1, 1, 1, 3, 0, 3600, D, False, True, None, T, None),
                             (2, 1, 1, None, 86399, 0, None, True, None, None, None, None),
                             (3, None, 2, 99999, BIG, -5, None, None, None, None, None, None),
                             (4, 1, 404, -BIG - 1, -BIG - 1, None, dt.date(1970, 1, 1), True, True, None, None, None)],
        "schedule_locations": [(1, 1, 1, True), (2, 1, None, None), (3, 2, 2, False), (4, 4, 1, True)],
        "schedule_staff": [(1, 1, None), (1, 1, None), (1, 2, 3), (99, 1, 1)],
        "members": [(1, 1, 1, "a", "ÖRIVEN", None, None, dt.date(1900, 1, 1), None, None, D, None, True),
                    (2, None, None, None, None, None, None, None, None, None, None, None, None)],
        "check_ins": [(1, 1, 1, None, T), (1, 1, 1, None, T), (2, None, None, 5, T), (3, 2, 1, 1, None)],
    }
    for name, data in rows.items():
        ddl = TABLE_DDL[name]
        if name == "class_types":
            data = [r[:7] + (None if r[7] is None else __import__("decimal").Decimal(str(r[7])),) + r[8:]
                    for r in data]
        spark.createDataFrame(data, ddl).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    routes = list(ROUTES.values()) + ["/api/logger", "/unknown/route"]
    reqs = []
    n = 0
    for route in routes:
        for body in hostile_bodies():
            n += 1
            reqs.append((n, T + dt.timedelta(seconds=n), route, "test", body))
    spark.createDataFrame(reqs, TABLE_DDL["api_requests"]).coalesce(1).write.parquet(
        os.path.join(folder, "api_requests.parquet"))
    nightly = [(i, T, route, "test", body) for i, (route, body) in enumerate(
        (route, body) for actions in upkeep.ROUTES.values() for route in actions.values() for body in hostile_bodies())]
    catalogues = {
        "catalogue_requests": (nightly, TABLE_DDL["api_requests"]),
        "roles": ([(1, None, None, 1), (2, "", "x", -5), (3, "a", None, -5)],
                  "roleId BIGINT, roleName STRING, roleDescription STRING, roleOrderId INT"),
        "lookups": ([(1, "duration", None, None, None, None), (1, "duration", None, None, None, None), (2, "reservationCount", "", "", None, -1),
                     (3, "other", None, None, None, 2**31 - 1)],
                    "lookupId BIGINT, kind STRING, name STRING, description STRING, cost DECIMAL(10,2), number INT"),
        "uploads": ([(1, "", T, None), (2, " a/b-ü", T, -1)], "uploadId BIGINT, originalName STRING, uploadedAt TIMESTAMP, sizeBytes BIGINT"),
    }
    for name, (data, ddl) in catalogues.items():
        spark.createDataFrame(data, ddl).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_survives_hostile_inputs(spark, hostile_dir, name):
    df = jobs()[name](spark, hostile_dir)
    df.collect()
