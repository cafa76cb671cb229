"""Accounts proposed by name alone, for made-up people."""

import random

from rosterlink.operators import linkage

CREDENTIALS = "Employee_ID string, Last_Name string, First_Name string, Current_Issuance_Status string"
ACCOUNTS = "employeeid string, samaccountname string, displayname string"


def names(count, rng):
    syllables = ["mar", "tel", "o", "vin", "ska", "bre", "un", "dol", "fi", "ra", "qu", "ex", "ly", "pom"]
    made = set()
    while len(made) < count:
        made.add(tuple("".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(2)))
    return sorted(made)


def test_typing_errors_and_swapped_names_are_found(spark):
    rng = random.Random(9)
    people, accounts = [], []
    for i, (last, first) in enumerate(names(600, rng), 1):
        accounts.append((str(i) if i % 3 else None, f"user{i}", f"{last.title()}, {first.title()}"))
        if i % 4 == 0:
            last = last[0] + last[2:]
        elif i % 4 == 1:
            last, first = first, last
        elif i % 4 == 2:
            first = first[0] + first[2] + first[1] + first[3:]
        if i % 9:
            people.append((f"{i}.0", f" {last.upper()}", first, "ACTIVE"))
    # Nobody's accounts, and people that have none.
    accounts += [(None, f"svc{i}", f"svc {i}") for i in range(20)] + [("", "x", None), (None, "y", ","), (None, None, "a, b")]
    people += [(str(1000 + i), last, first, None) for i, (last, first) in enumerate(names(40, random.Random(77)))]
    people += [(None, "a", "b", None), ("2000", None, "b", None), ("2001", "", " ", None)]
    rows = linkage.probable_accounts(
        spark.createDataFrame(people, CREDENTIALS), spark.createDataFrame(accounts, ACCOUNTS)
    ).collect()
    assert len({r["emplid"] for r in rows}) == len(rows)
    right = [r for r in rows if r["samaccountname"] == f"user{r['emplid']}"]
    expected = [i for i in range(3, 601, 3) if i % 9]
    assert len(right) >= 0.97 * len(rows)
    assert len(right) >= 0.95 * len(expected)
    assert all(0.5 <= r["probability"] <= 1 for r in rows)


def test_people_of_one_name_share_its_account(spark):
    people = [(str(i), "Marsko", "Telvin", None) for i in (1, 2, 3)] + [("4", "Dolfira", "Brequ", None)]
    people += [(str(100 + i), last, first, None) for i, (last, first) in enumerate(names(50, random.Random(3)))]
    accounts = [(None, "b", "marsko, telvin "), (None, "d", "Dolfira, Brequ"), (None, "c", "DOLFIRA, BREQU")]
    accounts += [(None, f"u{i}", f"{last}, {first}") for i, (last, first) in enumerate(names(50, random.Random(3)))]
    rows = linkage.probable_accounts(spark.createDataFrame(people, CREDENTIALS), spark.createDataFrame(accounts, ACCOUNTS))
    found = {r["emplid"]: r["samaccountname"] for r in rows.collect()}
    assert not {1, 2, 3} & set(found)
    assert found[4] == "c"


def test_no_people_or_accounts(spark):
    none = spark.createDataFrame([], CREDENTIALS), spark.createDataFrame([], ACCOUNTS)
    some = spark.createDataFrame([("1", "a", "b", None)], CREDENTIALS)
    assert linkage.probable_accounts(*none).count() == 0
    assert linkage.probable_accounts(some, none[1]).count() == 0


def test_keys_of_names_are_not_broadcast(spark):
    made = spark.createDataFrame(names(300, random.Random(5)), "last string, first string")
    compared = linkage._compared(made, made)
    assert compared.count() >= 300
    assert "Broadcast" not in compared._jdf.queryExecution().executedPlan().toString()


def test_many_chance_meetings_hide_no_equal_names():
    # Of five billion pairs most names that meet have one part in common by chance.
    met = {(0, 0): 674_000, (0, 3): 99_000, (3, 0): 88_000, (1, 1): 3_500, (2, 3): 11_000, (3, 3): 21_000}
    at_random = {(0, 0): 3_980_000, (0, 1): 9_000, (1, 0): 10_000, (0, 2): 1_200, (2, 0): 1_400, (0, 3): 850, (3, 0): 950}
    learned = linkage.learn_patterns(met, [at_random] * 2, 5_400_000_000)
    assert learned[3, 3] > 0.95 and learned[2, 3] > 0.9
    assert learned[0, 3] == learned[3, 0] == learned[1, 1] == 0
