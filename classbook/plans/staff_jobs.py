"""Staff jobs over a folder of gym tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classbook.functions import payload as P
from classbook.operators import staff
from classbook.session import prepare_session, work_dir
from classbook.sources.requests import requests_for
from classbook.sources.tables import read_table


def _t(spark, d, *names):
    prepare_session(spark)
    return [read_table(spark, d, n) for n in names]


def users_by_account_code_job(spark: SparkSession, tables_dir: str, account_code=None) -> DataFrame:
    """Staff of a tenant by account code, one row per user and role."""
    return staff.users_by_account_code(*_t(spark, tables_dir, "accounts", "users", "user_roles"), account_code)


def users_by_role_job(spark: SparkSession, tables_dir: str, role_id=5) -> DataFrame:
    """Holders of a role with their profile text, per profile studio."""
    return staff.users_by_role(*_t(spark, tables_dir, "users", "user_roles", "profiles"), role_id)


def users_by_location_role_job(spark: SparkSession, tables_dir: str, role_id=5, location_id=1) -> DataFrame:
    """Holders of a role who work at a studio."""
    return staff.users_by_location_role(*_t(spark, tables_dir, "users", "user_roles", "profiles"),
                                        role_id, location_id)


def user_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staff with role names and profile text."""
    return staff.user_roster(*_t(spark, tables_dir, "accounts", "users", "user_roles", "profiles"))


def account_roster_job(spark: SparkSession, tables_dir: str, account_code=None) -> DataFrame:
    """A tenant's staff roster without the SuperAdmin role."""
    return staff.account_roster(*_t(spark, tables_dir, "accounts", "users", "user_roles", "profiles"),
                                account_code)


def user_detail_job(spark: SparkSession, tables_dir: str, user_id=None) -> DataFrame:
    """One detail row per staff member."""
    return staff.user_detail(*_t(spark, tables_dir, "users", "user_roles", "profiles"), user_id)


def users_by_status_job(spark: SparkSession, tables_dir: str, account_id=1, status="Active") -> DataFrame:
    """A tenant's active or inactive staff with role lists."""
    return staff.users_by_status(*_t(spark, tables_dir, "users", "user_roles"), account_id, status)


def password_requests(api_requests: DataFrame) -> DataFrame:
    """Password-change requests with their user, account and code read out."""
    return staff.password_fields(requests_for(api_requests, "/user/update-user-password"))


def validate_user_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each password-change request names a user of its stated account."""
    accounts, users, api = _t(spark, tables_dir, "accounts", "users", "api_requests")
    return staff.validate_user_accounts(accounts, users, password_requests(api))


def new_user_requests(api_requests: DataFrame) -> DataFrame:
    """New-user requests with the account code and person fields read out."""
    r = requests_for(api_requests, "/user/add-user")
    v = F.col("v")
    return r.select("request_id", "receivedAt", "is_object", "v",
                    P.as_js_string(v, "accountcode").alias("accountCode"),
                    *[P.as_text(v, c).alias(c) for c in staff.PERSON_FIELDS])


def find_duplicate_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each new-user request repeats an existing person."""
    users, api = _t(spark, tables_dir, "users", "api_requests")
    return staff.find_duplicate_users(users, new_user_requests(api).where(F.col("is_object")))


def resolve_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenant of each new-user request's account code."""
    accounts, api = _t(spark, tables_dir, "accounts", "api_requests")
    return staff.resolve_accounts(accounts, new_user_requests(api))


def profile_requests(api_requests: DataFrame) -> DataFrame:
    """Profile-edit requests with their user id read out."""
    r = requests_for(api_requests, "/user/update-profile")
    return r.withColumn("userId", P.as_id(F.col("v"), "userId"))


def resolve_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile each profile-edit request changes."""
    profiles, api = _t(spark, tables_dir, "profiles", "api_requests")
    return staff.resolve_profiles(profiles, profile_requests(api))


def welcome_outbox_job(spark: SparkSession, tables_dir: str, base_url=staff.DEFAULT_BASE_URL) -> DataFrame:
    """Build the reset messages and write them as the outbox table; nothing is sent."""
    accounts, users = _t(spark, tables_dir, "accounts", "users")
    out = work_dir(spark, "welcome_outbox")
    staff.welcome_outbox(accounts, users, base_url).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def enrich_by_zip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and state of each tenant's zip from the studios' zip directory."""
    return staff.enrich_by_zip(*_t(spark, tables_dir, "accounts", "locations"))
