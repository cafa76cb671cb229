"""Status rules of the reconciliation report, as Column expressions.

Every comparison is exact and case-sensitive, and a NULL input fails every
test.  As these are built-in expressions, Catalyst folds the literals and the
whole classification runs in generated code after the joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Issuance states that count as an active credential.
ACTIVE_ISSUANCE = (
    "ACTIVE",
    "ISSUANCE REQUEST PENDING",
    "CARD PRINTING IN PROCESS",
    "CARD DELIVERED",
    "CREDENTIAL IN TRANSIT",
    "PRINTING COMPLETE",
)

# Case-sensitive substrings in a directory description that mark leave.
LEAVE_MARKERS = ("LWOP", "coming back")

# Reviewer notes, in rule order.
NOTE_AD_NO_PIV = "Active in AD, no PIV record"
NOTE_PIV_SUSPENDED = "PIV suspended, AD active"
NOTE_EXPIRED_ACTIVE_AD = "Contract expired but still active in AD"
NOTE_NO_RECORDS = "No USAccess or AD record found"
NOTE_CONTRACT_INACTIVE = "PoP expired - contract inactive"
NOTE_LWOP = "LWOP noted in AD description"
NOTE_COMING_BACK = "Coming back noted in AD description"
NOTE_UNUSUAL_PIV = "Unusual PIV issuance status"

# A date alone, or a date followed by a space or 'T' and a time of day.
EXPIRY_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]*)?)?)?\z"


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def parse_expiry(expire: Column) -> Column:
    """Read an expiry written as ISO text; other forms and invalid dates give NULL."""
    text = F.trim(expire.cast("string"))
    day = F.regexp_extract(text, EXPIRY_PATTERN, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def contract_status(contract_status: Column, expire_on: Column, as_of) -> Column:
    """'Active' when the status is exactly 'A' and the contract runs to as_of or later."""
    return F.when(
        (contract_status == "A") & (expire_on >= as_date(as_of)), "Active"
    ).otherwise("Inactive")


def credential_status(issuance: Column) -> Column:
    return (
        F.when(issuance == "TERMINATED", "Terminated")
        .when(issuance == "SUSPENDED", "Suspended")
        .when(issuance.isin(*ACTIVE_ISSUANCE), "Active")
        .otherwise("Unknown")
    )


def account_status(disabled: Column) -> Column:
    return F.when(disabled == "Disabled", "Disabled").otherwise("Active")


def _true(cond: Column) -> Column:
    """SQL CASE treats NULL as false; make that explicit so chains can be combined."""
    return F.coalesce(cond, F.lit(False))


def overall_status(
    empowhr: Column,
    piv: Column,
    account: Column,
    ad_description: Column,
    missing_usaccess: Column,
    missing_ad: Column,
) -> Column:
    active_contract = empowhr == "Active"
    no_marker = ~ad_description.contains(LEAVE_MARKERS[0]) & ~ad_description.contains(
        LEAVE_MARKERS[1]
    )
    return (
        F.when(
            _true(
                active_contract
                & (account == "Active")
                & piv.isNotNull()
                & ~piv.isin("Suspended", "Terminated")
            ),
            "Active",
        )
        .when(_true(active_contract & (piv == "Terminated")), "Likely Inactive")
        .when(
            _true(active_contract & (account == "Disabled") & no_marker),
            "Inactive Account",
        )
        .when(
            _true(active_contract & (missing_usaccess == 1) & (missing_ad == 1)),
            "Inactive",
        )
        .otherwise("Needs Review")
    )


def review_note(
    empowhr: Column,
    piv: Column,
    account: Column,
    ad_description: Column,
    missing_usaccess: Column,
    missing_ad: Column,
    expire_on: Column,
    is_duplicate: Column,
    duplicate_count: Column,
    as_of,
) -> Column:
    return (
        F.when(
            _true((missing_usaccess == 1) & (missing_ad == 0) & (account == "Active")),
            NOTE_AD_NO_PIV,
        )
        .when(_true((piv == "Suspended") & (account == "Active")), NOTE_PIV_SUSPENDED)
        .when(
            _true(
                (empowhr == "Active")
                & (expire_on < as_date(as_of))
                & (account == "Active")
            ),
            NOTE_EXPIRED_ACTIVE_AD,
        )
        .when(_true((missing_usaccess == 1) & (missing_ad == 1)), NOTE_NO_RECORDS)
        .when(_true(empowhr == "Inactive"), NOTE_CONTRACT_INACTIVE)
        .when(_true(ad_description.contains(LEAVE_MARKERS[0])), NOTE_LWOP)
        .when(_true(ad_description.contains(LEAVE_MARKERS[1])), NOTE_COMING_BACK)
        .when(_true(piv == "Unknown"), NOTE_UNUSUAL_PIV)
        .when(
            _true(is_duplicate == 1),
            F.concat(
                F.lit("Duplicate emplid in EmpowHR ("),
                duplicate_count.cast("string"),
                F.lit(" records)"),
            ),
        )
        .otherwise("")
    )
