"""Mobile promotion tier rules.

A snapshot row is eligible for a new tier when its current tier is NULL or exactly ``NONE`` and
its mobile service status is exactly ``L`` (live). The tier then follows from the promotion's
level-1 group and its data allowance (level-4 group with ``D-`` and ``GB`` removed); the first
matching rule wins, and an ineligible or unmatched row keeps its current tier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignflow.functions.text import null_if_empty, remove_all

# Tier names and the group values the rules test, exactly as the warehouse stores them.
SIM_ONLY = "SIM Only"
MULTI_SIM = "Multi SIM only"
HANDSET_MARK = "Handset"
UNLIMITED = "UNL"
TIER_LOW, TIER_MED, TIER_HIGH = "SIMO_LOW", "SIMO_MED", "SIMO_HIGH"
TIER_HANDSET = "Handset"
TIER_MULTI_SIM = "Multi SIM only"
# Allowance bands in GB: below LOW_BELOW is low, below HIGH_FROM is medium, the rest high.
LOW_BELOW, HIGH_FROM = 2, 10
# Markers removed from the level-4 group to leave the allowance.
ALLOWANCE_MARKERS = ("D-", "GB")


def allowance(group_l4: Column) -> Column:
    """Data allowance text: the level-4 group with every ``D-`` and ``GB`` removed, empty as NULL."""
    return null_if_empty(remove_all(group_l4, *ALLOWANCE_MARKERS))


def allowance_number(allow: Column) -> Column:
    """The allowance as an exact decimal, NULL when it is not a number."""
    return allow.try_cast("decimal(38,10)")


def is_bad_allowance(group_l1: Column, allow: Column) -> Column:
    """A ``SIM Only`` allowance that is neither unlimited nor a number."""
    bad = (group_l1 == SIM_ONLY) & allow.isNotNull() & (allow != UNLIMITED) & allowance_number(allow).isNull()
    return F.coalesce(bad, F.lit(False))


def is_eligible(current_tier: Column, mob_status: Column) -> Column:
    """The row may receive a tier: no tier yet (NULL or ``NONE``) and a live mobile service."""
    return (current_tier.isNull() | (current_tier == "NONE")) & (mob_status == "L")


def tier_for(group_l1: Column, allow: Column, otherwise: Column, on_bad: str = "error") -> Column:
    """First-match tier for an eligible row; ``otherwise`` when no rule matches.

    ``on_bad="error"`` fails the job on a ``SIM Only`` allowance that is not a number, as a
    numeric conversion would; ``on_bad="null"`` gives NULL for such rows instead.
    """
    num = allowance_number(allow)
    sim_only = group_l1 == SIM_ONLY
    bad_value = F.lit(None).cast("string")
    if on_bad == "error":
        bad_value = F.raise_error(
            F.concat(F.lit("allowance is not a number: "), allow)
        ).cast("string")
    elif on_bad != "null":
        raise ValueError("on_bad must be 'error' or 'null'")
    return (
        F.when(sim_only & (allow == UNLIMITED), F.lit(TIER_HIGH))
        .when(sim_only & allow.isNotNull() & num.isNull(), bad_value)
        .when(sim_only & (num < LOW_BELOW), F.lit(TIER_LOW))
        .when(sim_only & (num >= LOW_BELOW) & (num < HIGH_FROM), F.lit(TIER_MED))
        .when(sim_only & (num >= HIGH_FROM), F.lit(TIER_HIGH))
        .when(group_l1.contains(HANDSET_MARK), F.lit(TIER_HANDSET))
        .when(group_l1 == MULTI_SIM, F.lit(TIER_MULTI_SIM))
        .otherwise(otherwise)
    )


def backfilled_tier(current_tier: Column, mob_status: Column, group_l1: Column, group_l4: Column) -> Column:
    """The row's tier after backfill: eligible rows follow the rules, others keep their tier."""
    return F.when(
        is_eligible(current_tier, mob_status),
        tier_for(group_l1, allowance(group_l4), current_tier),
    ).otherwise(current_tier)
