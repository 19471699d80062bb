"""Velocity rules: labels for score calibration, and backtests of candidate rule sets."""

from collections.abc import Sequence
from math import isfinite
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from txguard.functions.scalars import account_key, columns, literal, alias_exprs
from txguard.schemas import VELOCITY_FEATURES
from txguard.storage.scratch import collect_bounded

_MAX_CANDIDATE_RULES = 5_000


class Rule(NamedTuple):
    """A threshold rule matching payments whose velocity ``feature`` reaches (``>=``) or exceeds (``>``) the limit."""

    feature: str
    comparison: str
    limit_value: float

    @property
    def is_valid(self) -> bool:
        """Whether the feature and comparison operator are supported and the limit is finite."""
        has_limit = self.limit_value is not None and isfinite(self.limit_value)
        return (
            has_limit
            and self.feature in VELOCITY_FEATURES
            and self.comparison in (">=", ">")
        )

    @property
    def condition(self) -> str:
        """The rule as a SQL predicate, or ``false`` if the rule is invalid."""
        return (
            f"({self.feature} {self.comparison} {literal(float(self.limit_value))})"
            if self.is_valid
            else "false"
        )


# The bank's limits on an account's recent amounts, payment counts, and distinct devices, IPs and locations.
BANK_RULES = (
    Rule("amt_sum_2min", ">=", 350_000_000),
    Rule("amt_sum_5min", ">=", 100_000_000),
    Rule("amt_sum_1d", ">=", 150_000_000),
    Rule("tx_count_5min", ">=", 3),
    Rule("tx_count_1h", ">=", 51),
    Rule("distinct_device_5min", ">=", 2),
    Rule("distinct_ip_5min", ">=", 2),
    Rule("distinct_location_5min", ">=", 2),
)


def hit_conditions(rules: Sequence[Rule] = BANK_RULES) -> dict[str, str]:
    """Map each feature in ``rules`` to a SQL predicate that is true when any of its rules matches."""
    if not all(rule.is_valid for rule in rules):
        raise ValueError(f"not valid: {[rule for rule in rules if not rule.is_valid]}")
    return {
        rule.feature: " OR ".join(
            r.condition for r in rules if r.feature == rule.feature
        )
        for rule in rules
    }


def with_rule_hits(
    payments: DataFrame, rules: Sequence[Rule] = BANK_RULES
) -> DataFrame:
    """Add ``hit_<feature>`` flags and ``rule_hit`` (1 if any rule matches, else 0). Requires velocity features."""
    hit_exprs = {
        f"hit_{feature}": condition
        for feature, condition in hit_conditions(rules).items()
    }
    return payments.selectExpr(
        "*",
        *alias_exprs(hit_exprs),
        f"int({' OR '.join(['false', *hit_exprs.values()])}) AS rule_hit",
    )


def backtest(payments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each candidate rule's hits, distinct accounts, exclusive hits within its set, and the set's total hits.

    The few hand-written rules are inlined as expressions, so payments are scanned once and only hits are shuffled.
    """
    candidate_table = collect_bounded(
        candidates, _MAX_CANDIDATE_RULES, "candidate rules"
    )
    rule_sets: dict[str, dict[int, Rule]] = {}
    valid_flags = []
    for row in candidate_table.to_pylist():
        rule = Rule(*(row[field] for field in Rule._fields))
        rule_sets.setdefault(row["rule_set"], {})[row["rule_id"]] = rule
        valid_flags.append(rule.is_valid)

    rule_id_exprs = (_matching_rule_ids_expr(rules) for rules in rule_sets.values())
    count_exprs = {
        "n_hits": "count(*)",
        "n_accounts": "count(DISTINCT account)",
        "n_sole_hits": "count_if(n_in_set = 1)",
        "n_first_in_set": "count_if(position = 0)",
    }
    hit_counts = (
        payments.selectExpr(
            f"{account_key('source_account')} AS account",
            f"explode(CAST(array({', '.join(rule_id_exprs)}) AS array<array<bigint>>)) AS rule_ids",
        )
        .selectExpr(
            "account",
            "size(rule_ids) AS n_in_set",
            "posexplode(rule_ids) AS (position, rule_id)",
        )
        .groupBy("rule_id")
        .agg(*columns(count_exprs))
    )
    rules = payments.sparkSession.createDataFrame(
        candidate_table.append_column("is_valid", pa.array(valid_flags, pa.bool_()))
    )
    return rules.join(hit_counts, "rule_id", "left").selectExpr(
        "rule_id",
        "rule_set",
        "feature",
        "is_valid",
        *alias_exprs(
            {
                name: f"coalesce({name}, 0L)"
                for name in ("n_hits", "n_accounts", "n_sole_hits")
            }
        ),
        "coalesce(sum(n_first_in_set) OVER (PARTITION BY rule_set), 0L) AS n_set_hits",
    )


def _matching_rule_ids_expr(rules: dict[int, Rule]) -> str:
    ids = ", ".join(
        f"if({rule.condition}, {rule_id}L, NULL)" for rule_id, rule in rules.items()
    )
    return f"array_compact(array({ids}))"
