"""Changes to staff: sign-ups, new and edited users, profiles, passwords and deactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.functions.payload import skill_names
from classbook.functions.text import fold
from classbook.operators.changes.base import (ChangeResult, Edits, DUPLICATE, INVALID, NOT_FOUND, accepted, insert,
                                              latest_per_key, mark_existing, outcomes, overwrite, replace_children,
                                              with_new_ids, with_status)
from classbook.operators.lookups import broadcast_if_small, created_by, named_in
from classbook.operators.ordering import allocate_ids, max_id
from classbook.operators.staff import (DEFAULT_BASE_URL, PERSON_FIELDS, find_duplicate_users, outbox_message,
                                       reset_link, resolve_accounts, validate_user_accounts)
from classbook.schemas import Role

ACCOUNT_FIELDS = ["accountName", "accountPhone", "accountEmail", "accountAddress", "accountCity", "accountState",
                  "accountZip"]


def deactivate_users(users: DataFrame, requests: DataFrame) -> ChangeResult:
    """Soft-delete: each named user gets isActive -1; roles and profiles stay."""
    v = F.col("v")
    r = mark_existing(requests.withColumn("_uid", P.as_id(v, "userId")), users, [("_uid", "userId")])
    j = with_status(r, (~F.col("_known"), NOT_FOUND))
    hits = accepted(j).select(F.col("_uid").alias("userId"), F.lit(-1).alias("isActive"),
                              F.lit("API User Delete").alias("updatedBy"), "request_id")
    last = latest_per_key(hits, "userId", ["isActive", "updatedBy"])
    return ChangeResult({"users": overwrite(users, "userId", last, ["isActive", "updatedBy"])}, outcomes(j),
                        edits={"users": Edits("userId", hits, ["isActive", "updatedBy"])})


def set_password_hashes(accounts: DataFrame, users: DataFrame, requests: DataFrame) -> ChangeResult:
    """Store ready-made credential hashes for requests that pass the account check; never hashes again."""
    v = F.col("v")
    r = requests.withColumn("_hash", P.as_text(v, "passwordHash"))
    checked = validate_user_accounts(accounts, users, r).withColumnRenamed("request_id", "_rid")
    r = r.join(checked, r["request_id"] == checked["_rid"], "left")
    j = with_status(r, (F.coalesce(F.col("_hash"), F.lit("")) == "", INVALID), (~F.col("valid"), NOT_FOUND))
    edits = accepted(j).select("request_id", "userId", F.col("_hash").alias("password"),
                               F.lit("API Password Update").alias("updatedBy"))
    last = latest_per_key(edits, "userId", ["password", "updatedBy"])
    return ChangeResult({"users": overwrite(users, "userId", last, ["password", "updatedBy"])}, outcomes(j),
                        edits={"users": Edits("userId", edits, ["password", "updatedBy"])})


def blank_profiles(user_ids: DataFrame, profiles: DataFrame) -> DataFrame:
    """One blank profile per user of (userId, request_id) without one, with new ids after the largest."""
    need = (user_ids.groupBy("userId").agg(F.min("request_id").alias("request_id"))
            .join(named_in(profiles.select("userId"), user_ids.select("userId")), "userId", "left_anti"))
    ranked = allocate_ids(need.withColumnRenamed("userId", "_u"), max_id(profiles, "profileId"),
                          name="profileId", by="_u")
    return ranked.select("request_id", "profileId", F.col("_u").alias("userId"), F.lit("").alias("description"),
                         F.lit("").alias("skills"), F.lit("").alias("url"),
                         F.array().cast("array<struct<locationId:bigint,isHome:boolean>>").alias("locations"))


def _outbox(rows: DataFrame, base_url: str) -> DataFrame:
    """One welcome message per new user (the recipient may be NULL when no email was sent)."""
    link = reset_link(base_url, F.col("accountId"), F.col("userId"), F.col("accountCode"))
    subject, body = outbox_message(link, F.col("name"))
    return rows.select(
        "userId", F.col("email").alias("recipient"), link.alias("link"), subject.alias("subject"),
        body.alias("body"))


def register_accounts(accounts: DataFrame, users: DataFrame, user_roles: DataFrame, requests: DataFrame,
                      base_url: str = DEFAULT_BASE_URL, new_code=None) -> ChangeResult:
    """Sign up tenants: an account with a fresh code, its first user, that user's roles and a welcome message.

    ``new_code`` is the expression for the fresh account code (a random UUID
    by default); it is evaluated once and materialised, so the account table
    and the outbox carry the same code.
    """
    v = F.col("v")
    roles, roles_ok = P.id_list(v, "role")
    r = requests.withColumn("_roles", roles).withColumn("_hash", P.as_text(v, "passwordHash"))
    role_bad = P.field(v, "role").isNotNull() & ~(P.kind_of(P.field(v, "role")).startswith("ARRAY") & roles_ok)
    j = with_status(r, (role_bad, INVALID), (F.coalesce(F.col("_hash"), F.lit("")) == "", INVALID))
    ok = with_new_ids(accepted(j), accounts, "accountId")
    first_user = max_id(users, "userId")
    ok = (ok.withColumn("accountCode", F.expr("uuid()") if new_code is None else new_code)
          .withColumn("userId", F.lit(first_user) + F.col("new_id") - F.lit(max_id(accounts, "accountId")))
          .checkpoint(eager=True))
    acc_rows = ok.select(F.col("new_id").alias("accountId"), "accountCode",
                         *[P.as_js_string(v, c).alias(c) for c in ACCOUNT_FIELDS],
                         P.truthy(v, "isSuperAdmin").alias("isSuperAdmin"),
                         F.lit("API Account Register").alias("createdBy"))
    user_rows = ok.select(
        "request_id", "userId", F.col("new_id").alias("accountId"),
        P.as_js_string(v, "accountName").alias("name"), P.as_js_string(v, "accountEmail").alias("email"),
        P.as_js_string(v, "accountPhone").alias("phone"), P.as_js_string(v, "phone2").alias("phone2"),
        P.as_js_string(v, "accountAddress").alias("address"), P.as_js_string(v, "accountCity").alias("city"),
        P.as_js_string(v, "accountState").alias("state"), P.as_js_string(v, "accountZip").alias("zip"),
        F.col("_hash").alias("password"), F.lit(1).alias("isActive"),
        F.lit("API Register Insert of OWNER").alias("createdBy"))
    role_rows = ok.select("userId", F.explode(F.coalesce(F.col("_roles"), F.array().cast("array<bigint>")))
                          .alias("roleId"))
    mail = _outbox(user_rows.join(acc_rows.select("accountId", "accountCode"), "accountId"), base_url)
    return ChangeResult({"accounts": insert(accounts, acc_rows), "users": insert(users, user_rows),
                         "user_roles": insert(user_roles, role_rows)},
                        outcomes(j, ok), {"outbox": mail})


USER_FIELDS = ["name", "email", "phone", "phone2", "address", "city", "state", "zip"]


def add_users(accounts: DataFrame, users: DataFrame, user_roles: DataFrame, profiles: DataFrame,
              requests: DataFrame, base_url: str = DEFAULT_BASE_URL) -> ChangeResult:
    """Create staff users: resolve the tenant, reject duplicates, add roles, a blank instructor profile and mail.

    A request is a duplicate when a user of any tenant, or an earlier accepted
    request of the batch, has the same seven person fields (ignoring case and
    accents); of equal requests the first wins.
    """
    v = F.col("v")
    roles, roles_ok = P.id_list(v, "roleId")
    r = (requests.withColumn("accountCode", P.as_js_string(v, "accountcode"))
         .withColumn("_roles", roles).withColumn("_roles_ok", roles_ok & P.kind_of(P.field(v, "roleId"))
                                                 .startswith("ARRAY"))
         .withColumn("_hash", P.as_text(v, "passwordHash"))
         .withColumns({c: P.as_text(v, c) for c in PERSON_FIELDS}))
    resolved = resolve_accounts(accounts, r).select(F.col("request_id").alias("_rid"),
                                                    F.col("accountId").alias("_acc"))
    dup_old = find_duplicate_users(users, r).select(F.col("request_id").alias("_rid2"),
                                                    F.col("is_duplicate").alias("_dup_old"))
    r = r.join(resolved, r["request_id"] == resolved["_rid"], "left").join(
        dup_old, r["request_id"] == dup_old["_rid2"], "left")
    pre = (F.col("_acc").isNotNull() & F.coalesce(F.col("_roles_ok"), F.lit(False)) &
           (F.coalesce(F.col("_hash"), F.lit("")) != "") & F.col("is_object") & ~F.col("_dup_old"))
    keys = [fold(F.col(c)).alias(f"_k_{c}") for c in PERSON_FIELDS]
    cand = r.where(pre).select("request_id", *keys)
    complete = None
    for c in PERSON_FIELDS:
        term = F.col(f"_k_{c}").isNotNull()
        complete = term if complete is None else complete & term
    firsts = (cand.where(complete).groupBy(*[f"_k_{c}" for c in PERSON_FIELDS])
              .agg(F.min("request_id").alias("_first")))
    later = (cand.where(complete).join(firsts, [f"_k_{c}" for c in PERSON_FIELDS])
             .where(F.col("request_id") != F.col("_first")).select(F.col("request_id").alias("_later")))
    r = r.join(later, r["request_id"] == later["_later"], "left")
    j = with_status(r, (F.col("_acc").isNull(), NOT_FOUND),
               (~F.coalesce(F.col("_roles_ok"), F.lit(False)) | (F.coalesce(F.col("_hash"), F.lit("")) == ""),
                INVALID),
               (F.col("_dup_old") | F.col("_later").isNotNull(), DUPLICATE))
    # Several outputs read the accepted rows and their new ids; materialise them once.
    ok = with_new_ids(accepted(j), users, "userId").checkpoint(eager=True)
    user_rows = ok.select("request_id", F.col("new_id").alias("userId"), F.col("_acc").alias("accountId"),
                          *[P.as_js_string(v, c).alias(c) for c in USER_FIELDS],
                          F.col("_hash").alias("password"), P.as_js_string(v, "photoURL").alias("photoURL"),
                          F.lit(1).alias("isActive"), F.lit("API User Insert").alias("createdBy"))
    role_rows = ok.select(F.col("new_id").alias("userId"), F.explode("_roles").alias("roleId"))
    instructors = ok.where(F.array_contains("_roles", int(Role.INSTRUCTOR))).select(
        "request_id", F.col("new_id").alias("userId"))
    new_profiles = blank_profiles(instructors, profiles)
    mail = _outbox(user_rows.join(accounts.select("accountId", "accountCode"), "accountId"), base_url)
    return ChangeResult({"users": insert(users, user_rows), "user_roles": insert(user_roles, role_rows),
                         "profiles": insert(profiles, new_profiles)}, outcomes(j, ok), {"outbox": mail})


UPDATE_COLUMNS = USER_FIELDS + ["isActive", "resetPassword", "photoURL", "updatedBy"]


def update_users(users: DataFrame, user_roles: DataFrame, profiles: DataFrame, requests: DataFrame) -> ChangeResult:
    """Overwrite contact and status columns, replace the role set, give new instructors a blank profile.

    The latest accepted request per user decides the columns and the role set, and
    adds a blank profile if it lists Instructor and the user has no profile.
    """
    v = F.col("v")
    roles, roles_ok = P.id_list(v, "roleId")
    r = requests.withColumn("_uid", P.as_id(v, "userId")).withColumn("_roles", roles).withColumn("_rok", roles_ok)
    r = mark_existing(r, users, [("_uid", "userId")])
    j = with_status(r, (~F.col("_known"), NOT_FOUND), (~F.col("_rok"), INVALID))
    upload = P.as_text(v, "uploadedFile")
    photo = F.when(upload.isNotNull(), F.concat(F.lit("/uploads/"), upload)).otherwise(P.as_js_string(v, "photoURL"))
    edits = accepted(j).select(
        "request_id", F.col("_uid").alias("userId"), *[P.as_js_string(v, c).alias(c) for c in USER_FIELDS],
        P.as_int(v, "isActive").alias("isActive"),
        F.when(P.kind_of(P.field(v, "resetPassword")) == "BOOLEAN", P.as_bool(v, "resetPassword")).alias(
            "resetPassword"),
        photo.alias("photoURL"), F.lit("API User Update").alias("updatedBy"), F.col("_roles").alias("_roles"))
    last = latest_per_key(edits, "userId", UPDATE_COLUMNS + ["_roles", "request_id"])
    new_users = overwrite(users, "userId", last, UPDATE_COLUMNS)
    new_roles = replace_children(user_roles, last, last.select("userId", F.explode("_roles").alias("roleId")),
                                 "userId")
    instructors = last.where(F.array_contains("_roles", int(Role.INSTRUCTOR))).select("request_id", "userId")
    new_profiles = insert(profiles, blank_profiles(instructors, profiles))
    return ChangeResult({"users": new_users, "user_roles": new_roles, "profiles": new_profiles}, outcomes(j),
                        edits={"users": Edits("userId", edits, UPDATE_COLUMNS)})


def update_profiles(profiles: DataFrame, skills: DataFrame, requests: DataFrame) -> ChangeResult:
    """Edit instructor profiles: new skills join the catalogue, text goes to all the user's profiles,
    and a numeric primaryStudio replaces the first profile's studios (home first, then alternates)."""
    v = F.col("v")
    names, new_names = skill_names(v)
    prim_kind = P.kind_of(P.field(v, "primaryStudio"))
    prim_is_number = prim_kind.isin("BIGINT", "DOUBLE") | prim_kind.startswith("DECIMAL")
    alt_is_array = F.coalesce(P.kind_of(P.field(v, "altStudio")).startswith("ARRAY"), F.lit(False))
    r = requests.withColumn("_uid", P.as_id(v, "userId"))
    own = profiles.select("userId", "profileId", created_by(profiles).alias("_since"))
    first = (named_in(own, r.select(F.col("_uid").alias("userId")))
             .groupBy("userId").agg(F.min("profileId").alias("_first"), F.min("_since").alias("_since")))
    r = (r.join(first, r["_uid"] == first["userId"], "left").drop("userId")
         .withColumn("_first", F.when(F.col("_since") < F.col("request_id"), F.col("_first"))))
    skills_not_array = ~F.coalesce(P.kind_of(P.field(v, "profileSkills")).startswith("ARRAY"), F.lit(False))
    j = with_status(r, (skills_not_array | (prim_is_number & ~alt_is_array), INVALID),
               (F.col("_first").isNull(), NOT_FOUND))
    ok = accepted(j).select(
        "request_id", F.col("_uid").alias("userId"), "_first",
        P.as_js_string(v, "profileDescription").alias("description"), names.alias("skills"),
        P.as_js_string(v, "profileURL").alias("url"), new_names.alias("_new_skills"),
        F.when(prim_is_number, F.concat(
            F.array(F.struct(P.as_id(v, "primaryStudio").alias("locationId"), F.lit(True).alias("isHome"))),
            F.transform(F.try_variant_get(P.field(v, "altStudio"), "$", "array<bigint>"),
                        lambda x: F.struct(x.alias("locationId"), F.lit(False).alias("isHome")))))
        .alias("_studios"))
    text = latest_per_key(ok, "userId", ["description", "skills", "url"])
    studios = latest_per_key(ok.where(F.col("_studios").isNotNull()), "_first", ["_studios"])
    # One change set by profile, so that the profiles are read and joined once.
    own = named_in(profiles.select("profileId", "userId"), text.select("userId"))
    changes = own.join(text, "userId").join(studios, F.col("profileId") == F.col("_first"), "left").select(
        F.col("profileId").alias("_id"), *[F.col(c).alias(f"_{c}") for c in ("description", "skills", "url")], "_studios",
        F.col("_first").isNotNull().alias("_moved"))
    new_profiles = profiles.join(broadcast_if_small(changes), F.col("profileId") == F.col("_id"), "left").withColumns({
        **{c: F.when(F.col("_id").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in ("description", "skills", "url")},
        "locations": F.when(F.col("_moved"), F.col("_studios")).otherwise(F.col("locations"))})
    new_profiles = new_profiles.select(*profiles.columns)
    wanted = ok.select("request_id", F.posexplode("_new_skills").alias("_pos", "skillName"))
    numbered = allocate_ids(wanted, max_id(skills, "skillId"), name="skillId", then=[F.col("_pos").asc()])
    skill_rows = numbered.select("skillId", "skillName", F.lit("").alias("skillDescription"))
    return ChangeResult({"profiles": new_profiles, "skills": insert(skills, skill_rows)}, outcomes(j))
