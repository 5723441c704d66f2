"""Accounts: directories, lookups, duplicate detection and account changes.

Usernames compare under the Unicode root collation at primary strength (case
and accents ignored, white space significant); phones compare as raw text.

Sign-ups and edits must keep usernames and phones unique in ``seq`` order,
and a refused request reserves nothing, so whether a request is accepted
depends on the outcomes of earlier ones.  ``settle`` finds those outcomes
exactly: each pass decides every request from the previous pass's outcomes on
earlier requests; the one-at-a-time result is the only fixed point, reached
once no outcome changes (a request is settled after at most as many passes
as there are earlier requests it depends on, usually one or two).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from miseplace.functions.expressions import blank_to_null, name_key, strip_space
from miseplace.functions.rules import DEFAULT_RULES, ROLE_CUSTOMER, ROLE_STAFF, ROLES, Rules
from miseplace.functions.checkpoints import materialize, written
from miseplace.operators.change import Change
from miseplace.operators.listing import paginate, search_rows
from miseplace.operators.quality import phone_reason
from miseplace.operators.reports import customers
from miseplace.sources.tables import Tables, of_kind

def customer_directory(t: Tables) -> DataFrame:
    """Every customer account with contact details and points balance."""
    return customers(t).select("user_id", "username", "email", "phone_number", "loyalty_point")


def staff_directory(t: Tables) -> DataFrame:
    """Every staff account (role 2) with phone number."""
    return t.app_users.filter(F.col("role_id") == ROLE_STAFF).select("user_id", "username", "phone_number", "role_id")


def search_customers(t: Tables, q: str = "ka") -> DataFrame:
    """Customers whose name or email contains q, literally and ignoring case."""
    return search_rows(customers(t).select("user_id", "username", "email"), q, ["username", "email"])


def customer_directory_page(t: Tables, page: int = 2, size: int | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One 1-based page of the customer list in name order (case and accents ignored), with the page count."""
    rows = customers(t).select("user_id", "username")
    order = [name_key("username").asc_nulls_first(), F.asc("user_id")]
    return paginate(rows, order, page, size or rules.page_size).select("user_id", "username", "pos", "total_pages")


def lookup_users(t: Tables, keys: DataFrame, role: int | None = None) -> DataFrame:
    """Account details for the user ids in ``keys``; ``known`` is false for ids without an account.

    With ``role``, accounts of other roles count as unknown.
    """
    accounts_ = t.app_users
    if role is not None:
        accounts_ = accounts_.filter(F.col("role_id") == role)
    details = accounts_.select(
        "user_id", "username", "email", "phone_number", "loyalty_point", "role_id", F.lit(True).alias("known")
    )
    return keys.join(details, "user_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def resolve_user_refs(t: Tables) -> DataFrame:
    """Account details for every user id named in customer requests; unknown ids flagged."""
    ids = t.customer_requests.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return lookup_users(t, ids).select(
        "user_id", "known", "username", "email", "phone_number", "loyalty_point", "role_id"
    )


_ACCOUNT_KINDS = ("signup", "staff_add", "profile_edit", "staff_edit")


def match_accounts(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Existing accounts sharing a candidate's username (collated) or exact phone.

    ``candidates`` has seq, username, phone_number and user_id (own id, may be
    NULL).  Two equi-joins, one per key, keep the plan free of OR conditions.
    """
    c = candidates.select("seq", F.col("user_id").alias("_own"), "username", "phone_number")
    a = accounts.select(F.col("user_id").alias("_uid"), F.col("username").alias("_name"), F.col("phone_number").alias("_phone"))
    by_name = c.join(a, name_key(c["username"]) == name_key(a["_name"])).select(
        "seq", "_own", "_uid", F.lit("username").alias("matched_on")
    )
    by_phone = c.filter(F.col("phone_number").isNotNull()).join(
        a.filter(F.col("_phone").isNotNull()), F.col("phone_number") == F.col("_phone")
    ).select("seq", "_own", "_uid", F.lit("phone").alias("matched_on"))
    both = by_name.unionByName(by_phone)
    return both.filter(F.col("_own").isNull() | (F.col("_uid") != F.col("_own"))).select(
        "seq", F.col("_uid").alias("user_id"), "matched_on"
    )


def duplicate_account_matches(t: Tables) -> DataFrame:
    """Per sign-up or edit request, existing accounts with the same username or phone."""
    cands = of_kind(t.admin_requests, *_ACCOUNT_KINDS).select("seq", "user_id", "username", "phone_number")
    return match_accounts(cands, t.app_users)


def settle(spark, decide: Callable[[DataFrame], DataFrame], requests: DataFrame) -> DataFrame:
    """Verdicts of requests that must equal applying them one at a time in seq order.

    ``decide(outcomes)`` returns (seq, reason) for every request, given the
    previous pass's outcomes (seq, reason; NULL reason = accepted).  Passes
    repeat until no outcome changes.
    """
    outcomes = requests.select("seq", F.lit(None).cast("string").alias("reason"))
    while True:
        nxt = written(decide(outcomes))
        diff = nxt.alias("n").join(outcomes.alias("o"), "seq").filter(
            ~F.col("n.reason").eqNullSafe(F.col("o.reason"))
        )
        if diff.isEmpty():
            return nxt
        outcomes = nxt


def _key_holders(requests: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """Per key, the first request accepted under the previous outcomes: it blocks all later ones."""
    accepted = requests.join(outcomes.filter(F.col("reason").isNull()), "seq")
    return accepted.groupBy(F.col(key).alias("_hkey")).agg(F.min("seq").alias("_hseq"))


def import_accounts(t: Tables, rules: Rules = DEFAULT_RULES) -> Change:
    """Create accounts from sign-up and staff requests in seq order, keeping names and phones unique."""
    reqs = of_kind(t.admin_requests, "signup", "staff_add").select(
        "seq",
        "ts",
        "kind",
        "username",
        "phone_number",
        F.when(F.col("kind") == "signup", F.lit(ROLE_CUSTOMER)).otherwise(F.col("role_id")).alias("role_id"),
    )
    local = F.when(~F.coalesce(F.col("role_id").isin(list(ROLES)), F.lit(False)), "bad_role").when(
        phone_reason("phone_number", rules).isNotNull(), "invalid_phone"
    )
    reqs = reqs.withColumn("_local", local).withColumn("_ukey", name_key("username"))
    # Clashes with accounts that already exist never change, so they are found once.
    name_taken = reqs.join(
        t.app_users.select(name_key("username").alias("_k")).distinct(), F.col("_ukey") == F.col("_k"), "left_semi"
    ).select("seq", F.lit(True).alias("_name_old"))
    phone_taken = reqs.join(
        t.app_users.filter(F.col("phone_number").isNotNull()).select(F.col("phone_number").alias("_p")).distinct(),
        F.col("phone_number") == F.col("_p"),
        "left_semi",
    ).select("seq", F.lit(True).alias("_phone_old"))
    base = materialize(
        reqs.join(name_taken, "seq", "left").join(phone_taken, "seq", "left").select(
            "seq", "username", "phone_number", "role_id", "ts", "_local", "_ukey",
            F.coalesce("_name_old", F.lit(False)).alias("_name_old"),
            F.coalesce("_phone_old", F.lit(False)).alias("_phone_old"),
        )
    )

    def decide(outcomes: DataFrame) -> DataFrame:
        names = _key_holders(base, outcomes, "_ukey")
        phones = _key_holders(base.filter(F.col("phone_number").isNotNull()), outcomes, "phone_number")
        name_new = base.join(names, (F.col("_ukey") == F.col("_hkey")) & (F.col("_hseq") < F.col("seq")), "left_semi")
        phone_new = base.join(phones, (F.col("phone_number") == F.col("_hkey")) & (F.col("_hseq") < F.col("seq")), "left_semi")
        flagged = (
            base.join(name_new.select("seq", F.lit(True).alias("_nn")), "seq", "left")
            .join(phone_new.select("seq", F.lit(True).alias("_pn")), "seq", "left")
        )
        reason = (
            F.when(F.col("_local").isNotNull(), F.col("_local"))
            .when(F.col("_name_old") | F.coalesce("_nn", F.lit(False)), "username_taken")
            .when(F.col("_phone_old") | F.coalesce("_pn", F.lit(False)), "phone_taken")
        )
        return flagged.select("seq", reason.alias("reason"))

    outcomes = settle(t.spark, decide, base)
    checked = base.join(outcomes, "seq")
    result = checked.select("seq", F.col("reason").isNull().alias("accepted"), "reason")
    top = t.app_users.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("_top"))
    new = checked.filter(F.col("reason").isNull()).crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("seq")).alias("user_id"),
        "username",
        "phone_number",
        F.col("role_id").cast("bigint"),
        F.lit(0).alias("loyalty_point"),
        F.lit(None).cast("string").alias("email"),
        F.col("ts").alias("created_at"),
    )
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "username", "reason")
    return Change(result=result, appends={"app_users": new}, rejects=rejects)


def _held_by_others(edits: DataFrame, held: str, wanted: str, at_first: str, asked: F.Column) -> DataFrame:
    """``seq`` of the edits whose ``wanted`` value another account holds at that moment.

    Accepted edits (``_ok``) give up the value ``held`` and take the wanted one.  A sweep over these moves in
    seq order, on top of the number of accounts that held the value ``at_first``, counts its holders at each
    edit, so a value that many accounts share costs no more than any other.
    """
    move = lambda value, delta: edits.filter(F.col("_ok") & F.col(value).isNotNull()).select(
        F.col(value).alias("value"), "seq", F.lit(1).alias("step"), F.lit(delta).alias("delta"), F.lit(None).cast("bigint").alias("others")
    )
    own = F.when(F.col(held).eqNullSafe(F.col(wanted)), 1).otherwise(0)
    asks = edits.filter(asked & F.col(wanted).isNotNull()).select(
        F.col(wanted).alias("value"), "seq", F.lit(0).alias("step"), F.lit(0).alias("delta"), (F.col(at_first) - own).alias("others")
    )
    sweep = Window.partitionBy("value").orderBy("seq", "step").rowsBetween(Window.unboundedPreceding, 0)
    rows = asks.unionByName(move(held, -1)).unionByName(move(wanted, 1)).withColumn("moved", F.sum("delta").over(sweep))
    return rows.filter((F.col("step") == 0) & (F.col("others") + F.col("moved") > 0)).select("seq")


def update_accounts(t: Tables) -> Change:
    """Profile and staff edits in seq order, keeping usernames unique and staff phones unused."""
    raw = of_kind(t.admin_requests, "profile_edit", "staff_edit").select("seq", "kind", "user_id", "username", "phone_number")
    is_profile = F.col("kind") == "profile_edit"
    edits = raw.select(
        "seq",
        "kind",
        "user_id",
        F.when(is_profile, strip_space("username")).otherwise(F.col("username")).alias("new_name"),
        F.when(is_profile, blank_to_null(strip_space("phone_number"))).otherwise(F.col("phone_number")).alias("new_phone"),
    )
    initial = t.app_users.select(
        "user_id", F.col("role_id").alias("_role"), F.lit(True).alias("_known"), name_key("username").alias("_key0"), F.col("phone_number").alias("_phone0")
    )
    local = (
        F.when(F.col("_known").isNull(), "unknown_user")
        .when(is_profile & (F.coalesce(F.col("new_name"), F.lit("")) == ""), "empty_username")
        .when(~is_profile & ~F.coalesce(F.col("_role") == ROLE_STAFF, F.lit(False)), "not_staff")
    )
    base = edits.join(initial, "user_id", "left").withColumn("_local", local).withColumn("_key", name_key("new_name"))
    # How many accounts held each wanted value before any edit.
    names = initial.groupBy(F.col("_key0").alias("_key")).agg(F.count("user_id").alias("_names"))
    phones = initial.groupBy(F.col("_phone0").alias("new_phone")).agg(F.count("user_id").alias("_phones"))
    base = base.join(names, "_key", "left").join(phones, "new_phone", "left").fillna(0, ["_names", "_phones"])
    base = materialize(base)

    def decide(outcomes: DataFrame) -> DataFrame:
        accepted = outcomes.filter(F.col("reason").isNull()).select("seq", F.lit(True).alias("_ok"))
        rows = base.join(accepted, "seq", "left").withColumn("_ok", F.coalesce("_ok", F.lit(False)))
        # What the account holds when the edit comes: the values of its last accepted edit, or its first ones.
        before = Window.partitionBy("user_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        last = F.last(F.when(F.col("_ok"), F.struct("_key", "new_phone")), ignorenulls=True).over(before)
        rows = rows.withColumn("_last", last).withColumns(
            {
                "_held_key": F.when(F.col("_last").isNull(), F.col("_key0")).otherwise(F.col("_last._key")),
                "_held_phone": F.when(F.col("_last").isNull(), F.col("_phone0")).otherwise(F.col("_last.new_phone")),
            }
        )
        judged = F.col("_local").isNull()
        names_hit = _held_by_others(rows, "_held_key", "_key", "_names", judged)
        phones_hit = _held_by_others(rows, "_held_phone", "new_phone", "_phones", judged & ~is_profile)
        flagged = base.join(names_hit.withColumn("_nt", F.lit(True)), "seq", "left").join(
            phones_hit.withColumn("_pt", F.lit(True)), "seq", "left"
        )
        reason = F.when(F.col("_local").isNotNull(), F.col("_local")).when(F.col("_nt"), "username_taken").when(F.col("_pt"), "phone_taken")
        return flagged.select("seq", reason.alias("reason"))

    outcomes = settle(t.spark, decide, base)
    checked = base.join(outcomes, "seq")
    ok = F.col("reason").isNull()
    result = checked.select(
        "seq",
        "user_id",
        ok.alias("accepted"),
        "reason",
        F.when(ok, F.col("new_name")).alias("username"),
        F.when(ok, F.col("new_phone")).alias("phone_number"),
    )
    last = checked.filter(ok).groupBy("user_id").agg(F.max_by(F.struct("new_name", "new_phone"), "seq").alias("_v"))
    users_out = (
        t.app_users.join(last, "user_id", "left")
        .withColumn("username", F.coalesce(F.col("_v.new_name"), F.col("username")))
        .withColumn("phone_number", F.when(F.col("_v").isNotNull(), F.col("_v.new_phone")).otherwise(F.col("phone_number")))
        .select(*t.app_users.columns)
    )
    rejects = checked.filter(~ok).select("seq", "user_id", "reason")
    return Change(result=result, tables={"app_users": users_out}, rejects=rejects)


def delete_staff(t: Tables) -> Change:
    """Delete staff accounts on request unless a cart, order or review still refers to them."""
    reqs = of_kind(t.admin_requests, "staff_delete").select("seq", "user_id")
    users = t.app_users.select("user_id", F.col("role_id").alias("_role"))
    refs = (
        t.carts.select("user_id")
        .unionByName(t.meal_orders.select("user_id"))
        .unionByName(t.reviews.select("user_id"))
        .distinct()
        .withColumn("_ref", F.lit(True))
    )
    first = reqs.groupBy("user_id").agg(F.min("seq").alias("_first"))
    checked = reqs.join(users, "user_id", "left").join(refs, "user_id", "left").join(first, "user_id", "left")
    staff = F.coalesce(F.col("_role") == ROLE_STAFF, F.lit(False))
    referenced = F.coalesce(F.col("_ref"), F.lit(False))
    # Only an unreferenced staff account is ever deleted, by its first request; later ones find it gone.
    reason = (
        F.when(F.col("user_id").isNull() | ~staff, "not_staff")
        .when(referenced, "referenced")
        .when(F.col("seq") != F.col("_first"), "not_staff")
    )
    checked = checked.withColumn("reason", reason)
    result = checked.select("seq", "user_id", F.col("reason").isNull().alias("accepted"), "reason")
    gone = checked.filter(F.col("reason").isNull()).select("user_id")
    rejects = checked.filter(F.col("reason").isNotNull()).select("seq", "user_id", "reason")
    return Change(result=result, tables={"app_users": t.app_users.join(gone, "user_id", "left_anti")}, rejects=rejects)


# ---------------------------------------------------------------- result SQL (DuckDB)

CUSTOMER_DIRECTORY_SQL = "SELECT user_id, username, email, phone_number, loyalty_point FROM app_users WHERE role_id = 1"

STAFF_DIRECTORY_SQL = "SELECT user_id, username, phone_number, role_id FROM app_users WHERE role_id = 2"

SEARCH_CUSTOMERS_SQL = """
SELECT user_id, username, email FROM app_users
WHERE role_id = 1 AND (contains(lower(coalesce(username, '')), 'ka') OR contains(lower(coalesce(email, '')), 'ka'))
"""

RESOLVE_USER_REFS_SQL = """
WITH ids AS (SELECT DISTINCT user_id FROM customer_requests WHERE user_id IS NOT NULL)
SELECT i.user_id, u.user_id IS NOT NULL AS known, u.username, u.email, u.phone_number, u.loyalty_point, u.role_id
FROM ids i LEFT JOIN app_users u USING (user_id)
"""
