"""Declared schemas of the gym tables, the role list and the sentinels.

Ids are 64-bit, times of day are seconds since midnight (INT), day 0 is Sunday,
timestamps are UTC instants and money is DECIMAL(10,2).
"""

from __future__ import annotations

from enum import IntEnum

from pyspark.sql import types as T

TABLE_DDL = {
    "accounts": "accountId BIGINT, accountCode STRING, accountName STRING, accountPhone STRING, "
                "accountEmail STRING, accountAddress STRING, accountCity STRING, accountState STRING, "
                "accountZip STRING, isSuperAdmin BOOLEAN, createdBy STRING",
    "locations": "locationId BIGINT, accountId BIGINT, locationName STRING, locationAddress STRING, "
                 "locationCity STRING, locationState STRING, locationZip STRING, locationPhone STRING, "
                 "locationEmail STRING, isActive BOOLEAN, createdBy STRING, updatedBy STRING",
    "users": "userId BIGINT, accountId BIGINT, name STRING, email STRING, phone STRING, phone2 STRING, "
             "address STRING, city STRING, state STRING, zip STRING, password STRING, photoURL STRING, "
             "isActive INT, resetPassword BOOLEAN, createdBy STRING, updatedBy STRING",
    "user_roles": "userId BIGINT, roleId BIGINT",
    "profiles": "profileId BIGINT, userId BIGINT, description STRING, skills STRING, url STRING, "
                "locations ARRAY<STRUCT<locationId: BIGINT, isHome: BOOLEAN>>",
    "class_types": "eventId BIGINT, accountId BIGINT, eventName STRING, eventDescription STRING, "
                   "isReservation BOOLEAN, reservationCount INT, isCostToAttend BOOLEAN, "
                   "costToAttend DECIMAL(10,2), isActive BOOLEAN, createdBy STRING, updatedBy STRING, "
                   "updatedOn TIMESTAMP",
    "schedule_entries": "scheduleMainId BIGINT, accountId BIGINT, eventId BIGINT, day INT, startTime INT, "
                        "endTime INT, selectedDate DATE, isRepeat BOOLEAN, isActive BOOLEAN, "
                        "createdBy STRING, createdOn TIMESTAMP, updatedBy STRING",
    "schedule_locations": "scheduleLocationId BIGINT, scheduleMainId BIGINT, locationId BIGINT, isActive BOOLEAN",
    "schedule_staff": "scheduleLocationId BIGINT, profileId BIGINT, altProfileId BIGINT",
    "members": "memberId BIGINT, memberPlanId BIGINT, homeLocationId BIGINT, firstName STRING, "
               "lastName STRING, phone STRING, email STRING, birthday DATE, contactName STRING, "
               "contactPhone STRING, signupDate DATE, renewalDate DATE, isActive BOOLEAN",
    "check_ins": "attendanceId BIGINT, memberId BIGINT, locationId BIGINT, eventId BIGINT, attendanceDate TIMESTAMP",
    "api_requests": "request_id BIGINT, receivedAt TIMESTAMP, route STRING, actor STRING, body STRING",
}

# Columns that must never be NULL; a row missing one is quarantined on ingest.
REQUIRED_COLUMNS = {
    "accounts": ["accountId", "accountCode"],
    "locations": ["locationId"],
    "users": ["userId", "accountId"],
    "user_roles": ["userId"],
    "profiles": ["profileId", "userId"],
    "class_types": ["eventId"],
    "schedule_entries": ["scheduleMainId", "eventId"],
    "schedule_locations": ["scheduleLocationId", "scheduleMainId"],
    "schedule_staff": ["scheduleLocationId", "profileId"],
    "members": ["memberId"],
    "check_ins": ["attendanceId"],
    "api_requests": ["request_id", "receivedAt", "route", "body"],
}

# Catalogue tables the request jobs build themselves.
SKILL_DDL = "skillId BIGINT, skillName STRING, skillDescription STRING"
PLAN_DDL = "planId BIGINT, planDescription STRING, planCost DECIMAL(10,2)"
ROLE_DDL = "roleId BIGINT, roleName STRING, roleDescription STRING, roleOrderId INT"
MEMBER_ACCOUNT_DDL = "memberId BIGINT, accountId BIGINT"


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a gym table."""
    return T._parse_datatype_string(TABLE_DDL[table])


class Role(IntEnum):
    """Staff roles and their ids."""

    SUPER_ADMIN = 1
    OWNER = 2
    ADMIN = 3
    LOCAL_ADMIN = 4
    INSTRUCTOR = 5
    STAFF = 6


# The role names shown to users, by role id, and the initial display order
# (roleOrderId) of each role: ids 1 to 6 ranked 1, 3, 2, 4, 7, 5.
ROLE_NAMES = {1: "SuperAdmin", 2: "Owner", 3: "Admin", 4: "LocalAdmin", 5: "Instructor", 6: "Staff"}
ROLE_ORDER = {1: 1, 2: 3, 3: 2, 4: 4, 5: 7, 6: 5}

# English weekday names by day number, 0 Sunday to 6 Saturday.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Location value meaning "several studios" when read and "every studio of the tenant" when written.
ALL_LOCATIONS = -99

# Outcome labels of change requests.
OK, INVALID, NOT_FOUND, DUPLICATE = "ok", "invalid", "not_found", "duplicate"
