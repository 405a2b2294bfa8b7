"""Staff reads: rosters, role lists, directories and account checks.

Role names come from the fixed role list, looked up inside expressions. Rosters need "one name per joined
row", which in a join-then-group plan multiplies each user's role rows by the
user's profile rows. Here each child table is aggregated by user first and the
repetition is rebuilt with ``array_repeat``, so no user's roles are ever
multiplied out across a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.functions.text import fold
from classbook.operators.lookups import created_by, named_in
from classbook.schemas import ROLE_NAMES, Role

USER_COLUMNS = ["userId", "accountId", "name", "email", "phone", "phone2", "address", "city", "state", "zip",
                "photoURL", "isActive", "resetPassword", "createdBy", "updatedBy"]
PROFILE_TEXT = ["description", "skills", "url"]


def role_name(role_id):
    """The name of a fixed role id; NULL for any other id."""
    names = F.create_map(*[x for rid, name in sorted(ROLE_NAMES.items()) for x in (F.lit(rid), F.lit(name))])
    return F.try_element_at(names, role_id.cast("bigint"))


def _named_roles(user_roles: DataFrame, drop_super_admin: bool) -> DataFrame:
    ur = user_roles
    if drop_super_admin:
        ur = ur.where(F.col("roleId") != F.lit(int(Role.SUPER_ADMIN)))
    named = ur.withColumn("roleName", role_name(F.col("roleId")))
    return named.where(F.col("roleName").isNotNull())


def _role_lists(user_roles: DataFrame, drop_super_admin: bool) -> DataFrame:
    """Per user, all known role rows sorted by roleId (repeats kept): (userId, roles array<struct>)."""
    named = _named_roles(user_roles, drop_super_admin)
    return named.groupBy("userId").agg(F.array_sort(F.collect_list(F.struct("roleId", "roleName"))).alias("roles"))


def _user_columns(users: DataFrame) -> list:
    return [F.col(c) for c in USER_COLUMNS]


def _match_code(accounts: DataFrame, account_code) -> DataFrame:
    if account_code is None:
        return accounts
    return accounts.where(fold(F.col("accountCode")) == fold(F.lit(account_code)))


def users_by_account_code(accounts: DataFrame, users: DataFrame, user_roles: DataFrame,
                          account_code=None) -> DataFrame:
    """One row per (user, role row) of a tenant found by code, SuperAdmin rows left out."""
    acc = _match_code(accounts, account_code).select("accountId", "accountName", "accountCode")
    rows = (acc.join(users, "accountId")
            .join(_named_roles(user_roles, drop_super_admin=True), "userId"))
    return rows.select("accountName", "accountCode", *_user_columns(users), F.col("roleName").alias("roleNames"))


def users_by_role(users: DataFrame, user_roles: DataFrame, profiles: DataFrame, role_id=int(Role.INSTRUCTOR)):
    """Holders of a role with profile text, one row per profile studio (a profile without studios: one row)."""
    holders = user_roles.where(F.col("roleId") == F.lit(role_id)).select("userId")
    prof = profiles.select("userId", *PROFILE_TEXT, F.explode_outer("locations").alias("_loc"))
    rows = holders.join(users, "userId").join(prof, "userId", "left")
    return rows.select("userId", "name", "email", "phone", "photoURL", "isActive", "skills", "description", "url")


def users_by_location_role(users: DataFrame, user_roles: DataFrame, profiles: DataFrame,
                           role_id=int(Role.INSTRUCTOR), location_id=1) -> DataFrame:
    """Holders of a role whose profile lists a studio, as home or alternate; one row per listing."""
    holders = user_roles.where(F.col("roleId") == F.lit(role_id)).select("userId")
    prof = (profiles.select("userId", *PROFILE_TEXT, F.explode("locations").alias("_loc"))
            .where(F.col("_loc.locationId") == F.lit(location_id)))
    rows = holders.join(users, "userId").join(prof, "userId")
    return rows.select("userId", "name", "email", "phone", "photoURL", "isActive", "skills", "description", "url")


def user_roster(accounts: DataFrame, users: DataFrame, user_roles: DataFrame, profiles: DataFrame,
                account_code=None, drop_super_admin: bool = False) -> DataFrame:
    """Staff with role names and profile text: one row per user and distinct profile content.

    ``roleNames`` repeats each role name once per profile in the group, as a
    join of roles and profiles followed by grouping would.
    """
    roles = _role_lists(user_roles, drop_super_admin)
    groups = (profiles.groupBy("userId", *PROFILE_TEXT).agg(F.count(F.lit(1)).alias("_k")))
    acc = _match_code(accounts, account_code).select("accountId", "accountName", "accountCode")
    base = acc.join(users, "accountId").join(roles, "userId")
    rows = base.join(groups, "userId", "left")
    k = F.coalesce(F.col("_k").cast("int"), F.lit(1))
    names = F.array_join(F.flatten(F.transform(F.col("roles"), lambda r: F.array_repeat(r["roleName"], k))), ", ")
    return rows.select("accountName", "accountCode", *_user_columns(users), names.alias("roleNames"),
                       *PROFILE_TEXT)


def account_roster(accounts, users, user_roles, profiles, account_code=None) -> DataFrame:
    """A tenant's roster with SuperAdmin role rows removed before grouping."""
    return user_roster(accounts, users, user_roles, profiles, account_code, drop_super_admin=True)


def user_detail(users: DataFrame, user_roles: DataFrame, profiles: DataFrame, user_id=None) -> DataFrame:
    """One row per user with a known role other than SuperAdmin: roles, profile summary and studios.

    Each child table is aggregated by user on its own (roles, profiles,
    profile studios) and joined back, instead of grouping their cross product.
    """
    named = _named_roles(user_roles, drop_super_admin=True)
    if user_id is not None:
        named = named.where(F.col("userId") == F.lit(user_id))
    roles = named.groupBy("userId").agg(F.array_sort(F.collect_set(F.struct("roleId", "roleName"))).alias("r"))
    roles = roles.select(
        "userId",
        F.array_join(F.transform("r", lambda x: x["roleName"]), ", ").alias("roleNames"),
        F.array_join(F.transform("r", lambda x: x["roleId"].cast("string")), ",").alias("roleId"))
    prof = profiles.groupBy("userId").agg(
        F.max("profileId").alias("profileId"), F.max("description").alias("profileDescription"),
        F.max("skills").alias("profileSkills"), F.max("url").alias("profileURL"))
    studios = (profiles.select("userId", F.explode("locations").alias("l"))
               .groupBy("userId").agg(
                   F.max(F.when(F.col("l.isHome") == F.lit(True), F.col("l.locationId"))).alias("primaryLocation"),
                   F.array_sort(F.collect_set(F.when(F.col("l.isHome") == F.lit(False), F.col("l.locationId"))))
                   .alias("_alt")))
    alt = F.when(F.size("_alt") > 0, F.array_join(F.transform("_alt", lambda x: x.cast("string")), ","))
    rows = users.join(roles, "userId").join(prof, "userId", "left").join(studios, "userId", "left")
    return rows.select(*_user_columns(users), "roleNames", "roleId", "profileId", "profileDescription",
                       "profileSkills", "profileURL", "primaryLocation", alt.alias("altLocations"))


STATUS_LABELS = {"Active": 1, "InActive": 0}


def users_by_status(users: DataFrame, user_roles: DataFrame, account_id=1, status="Active") -> DataFrame:
    """A tenant's active ('Active') or inactive ('InActive') staff with role names and ids as lists."""
    code = STATUS_LABELS.get(status)
    picked = users.where((F.col("accountId") == F.lit(account_id)) &
                         (F.col("isActive") == F.lit(code if code is not None else -2)))
    if code is None:
        picked = picked.where(F.lit(False))
    roles = _role_lists(user_roles, drop_super_admin=False)
    rows = picked.join(roles, "userId")
    return rows.select(*_user_columns(users),
                       F.array_join(F.transform("roles", lambda r: r["roleName"]), ", ").alias("roleNames"),
                       F.array_join(F.transform("roles", lambda r: r["roleId"].cast("string")), ",").alias("roleId"))


def password_fields(requests: DataFrame) -> DataFrame:
    """Password-change requests (with parsed bodies) with userId, accountId and accountCode read out."""
    v = F.col("v")
    return requests.withColumns({"userId": P.as_id(v, "userId"), "accountId": P.as_id(v, "accountId"),
                                 "accountCode": P.as_text(v, "accountCode")})


def validate_user_accounts(accounts: DataFrame, users: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, valid): the user belongs to accountId and accountCode names that same account.

    ``requests`` has request_id, is_object, userId, accountId and accountCode.
    """
    own = users.select("userId", "accountId", created_by(users).alias("_since"))
    owners = named_in(own, requests.select("userId", "accountId")).join(accounts.select("accountId", "accountCode"), "accountId")
    owners = owners.select(F.col("userId").alias("_u"), F.col("accountId").alias("_a"),
                           F.col("accountCode").alias("_c"), "_since", F.lit(True).alias("_hit"))
    cond = ((owners["_since"] < requests["request_id"]) & (requests["userId"] == owners["_u"]) & (requests["accountId"] == owners["_a"]) &
            (fold(requests["accountCode"]) == fold(owners["_c"])))
    j = requests.join(owners, cond, "left")
    valid = F.coalesce(F.col("is_object") & F.col("_hit"), F.lit(False))
    return j.select("request_id", valid.alias("valid"))


PERSON_FIELDS = ["name", "email", "phone", "address", "city", "state", "zip"]


def find_duplicate_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, is_duplicate): a user in any tenant equals the request on all seven person fields.

    Fields compare ignoring case and accents; a NULL on either side never matches.
    """
    keys = [fold(F.col(c)).alias(f"_{c}") for c in PERSON_FIELDS]
    people = (named_in(users.select(*keys, created_by(users).alias("_since")), requests.select(*keys))
              .groupBy(*[f"_{c}" for c in PERSON_FIELDS]).agg(F.min("_since").alias("_since"))
              .withColumn("_hit", F.lit(True)))
    cond = people["_since"] < requests["request_id"]
    for c in PERSON_FIELDS:
        term = fold(requests[c]) == people[f"_{c}"]
        cond = cond & term
    j = requests.join(people, cond, "left")
    return j.select("request_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("is_duplicate"))


def resolve_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, accountCode, accountId, status) for requests carrying an account code.

    ``requests`` has request_id, is_object and accountCode. Codes match ignoring
    case and accents, never white space.
    """
    acc = accounts.select(fold(F.col("accountCode")).alias("_code"), F.col("accountId").alias("_id"))
    j = requests.join(acc, fold(requests["accountCode"]) == acc["_code"], "left")
    status = (F.when(~F.col("is_object"), F.lit("invalid"))
              .when(F.col("_id").isNotNull(), F.lit("ok")).otherwise(F.lit("not_found")))
    return j.select("request_id", F.when(F.col("is_object"), F.col("accountCode")).alias("accountCode"),
                    F.when(status == "ok", F.col("_id")).alias("accountId"), status.alias("status"))


def resolve_profiles(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, userId, profileId, status): the user's lowest profileId, or not_found."""
    first = (named_in(profiles.select("userId", "profileId"), requests.select("userId"))
             .groupBy("userId").agg(F.min("profileId").alias("_pid")).withColumnRenamed("userId", "_uid"))
    j = requests.join(first, requests["userId"] == first["_uid"], "left")
    status = (F.when(~F.col("is_object"), F.lit("invalid"))
              .when(F.col("_pid").isNotNull(), F.lit("ok")).otherwise(F.lit("not_found")))
    return j.select("request_id", F.when(F.col("is_object"), F.col("userId")).alias("userId"),
                    F.when(status == "ok", F.col("_pid")).alias("profileId"), status.alias("status"))


DEFAULT_BASE_URL = "https://app.example"


def reset_link(base_url: str, account_id, user_id, account_code):
    """The password-set link carrying account id, user id and account code."""
    return F.concat(F.lit(base_url + "/reset-password?accountId="), account_id.cast("string"),
                    F.lit("&userId="), user_id.cast("string"), F.lit("&accountCode="), account_code)


def outbox_message(link, name=None):
    """Subject and body of a password-set message; the body carries the link exactly."""
    greeting = F.lit("Hello,") if name is None else F.concat(F.lit("Hello "), F.coalesce(name, F.lit("")), F.lit(","))
    body = F.concat(greeting, F.lit("\n\nUse this link to set your password:\n"), link,
                    F.lit("\n\nIf you did not expect this message you can ignore it.\n"))
    return F.lit("Set your password"), body


def welcome_outbox(accounts: DataFrame, users: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Password-reset messages for users flagged for reset; builds the messages and sends nothing."""
    flagged = users.where((F.col("resetPassword") == F.lit(True)) & F.col("email").isNotNull())
    rows = flagged.join(accounts.select("accountId", "accountCode"), "accountId")
    link = reset_link(base_url, F.col("accountId"), F.col("userId"), F.col("accountCode"))
    subject, body = outbox_message(link, F.col("name"))
    return rows.select("userId", F.col("email").alias("recipient"), link.alias("link"),
                       subject.alias("subject"), body.alias("body"))


def enrich_by_zip(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """City and state for each tenant's zip from the studios' zip directory, one city per zip.

    The directory keeps the lowest (city, state) per zip; a partial ``min`` per
    zip keeps it one small shuffle. Zips match exactly, untrimmed.
    """
    directory = (locations.where(F.col("locationZip").isNotNull())
                 .groupBy("locationZip")
                 .agg(F.min(F.struct(F.col("locationCity").alias("c"), F.col("locationState").alias("s"))).alias("m")))
    j = accounts.join(directory, accounts["accountZip"] == directory["locationZip"], "left")
    return j.select("accountId", "accountZip", F.col("m.c").alias("city"), F.col("m.s").alias("state_code"))
