"""Account edits that fight for the same values, against taking them one at a time."""

import random

from miseplace.operators import accounts
from miseplace.sources.tables import tables_from_frames

NAMES, PHONES = ["ann", "bob", "cy", "dee", "eve"], ["n/a", "n/a", "1", "2", None]


def test_edits_of_shared_values(spark):
    """Made-up accounts: most share one junk phone, and names change hands often."""
    rng = random.Random(2)
    users = [(i, f"user{i}" if i > 4 else NAMES[i], rng.choice(PHONES), 2 if i % 2 else 1) for i in range(60)]
    reqs = []
    for seq in range(120):
        staff = rng.random() < 0.5
        name = rng.choice([*NAMES, f"user{rng.randrange(60)}", f"new{seq}"])
        reqs.append((seq, "staff_edit" if staff else "profile_edit", rng.randrange(40), name, rng.choice([*PHONES, str(seq)])))
    state, expected = {i: [name, phone, role] for i, name, phone, role in users}, {}
    for seq, kind, user, name, phone in reqs:
        others = [v for i, v in state.items() if i != user]
        if kind == "staff_edit" and state[user][2] != 2:
            reason = "not_staff"
        elif any(v[0] == name for v in others):
            reason = "username_taken"
        elif kind == "staff_edit" and phone is not None and any(v[1] == phone for v in others):
            reason = "phone_taken"
        else:
            reason = None
            state[user][:2] = name, phone
        expected[seq] = reason
    t = tables_from_frames(
        spark,
        app_users=spark.createDataFrame(users, "user_id long, username string, phone_number string, role_id long"),
        admin_requests=spark.createDataFrame(reqs, "seq long, kind string, user_id long, username string, phone_number string"),
    )
    change = accounts.update_accounts(t)
    assert {r.seq: r.reason for r in change.result.collect()} == expected
    assert {r.user_id: (r.username, r.phone_number) for r in change.tables["app_users"].collect()} == {i: tuple(v[:2]) for i, v in state.items()}
