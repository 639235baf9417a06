"""Store and score boosted trees as a table of weighted rules, one per leaf."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from wardsight.functions.arrays import to_matrix
from wardsight.functions.columns import double_array, double_literal, quote
from wardsight.functions.scalars import sigmoid
from wardsight.models.scorers import Scorer
from wardsight.runtime import collect_small, create_literal_df
from wardsight.sources.schemas import SCHEMAS, schema_to_ddl

MAX_TESTS_AS_SQL = 1_000
"""Larger models are scored with NumPy, since their SQL expression would take longer to compile than to run."""


class RuleTest(NamedTuple):
    """The predicate ``above < value <= upto``. A bound of None means unbounded, and missing values never match."""

    feature: str
    above: float | None
    upto: float | None


class Rule(NamedTuple):
    """Adds ``weight`` to the log-odds of every row that passes all ``tests``."""

    tests: tuple[RuleTest, ...]
    weight: float


class RuleModel(Scorer):
    """A model whose log-odds are the sum of the weights of the rules that a row matches."""

    def __init__(self, rules: Iterable[Rule], rule_ids: Sequence[int] | None = None):
        rules = list(rules)
        self.rule_ids = rule_ids or range(1, len(rules) + 1)
        # Quantize the weights to a power-of-two step near the rounding error of their total, so that sums are exact
        # in any order. This preserves ties between scores, and a feature with no effect leaves the score unchanged.
        step = 2 * math.ulp(math.fsum(abs(rule.weight) for rule in rules))
        self.rules = [
            rule._replace(weight=round(rule.weight / step) * step) for rule in rules
        ]
        self.features = tuple(
            sorted({test.feature for rule in rules for test in rule.tests})
        )

    @classmethod
    def from_table(cls, risk_rules: DataFrame) -> RuleModel:
        """Load a model from a DataFrame with ``rule_id``, ``tests`` and ``weight`` columns."""
        rows = sorted(
            collect_small(risk_rules, "rules in a model"), key=lambda row: row.rule_id
        )
        rules = [
            Rule(tuple(RuleTest(*test) for test in row.tests), row.weight)
            for row in rows
        ]
        return cls(rules, [row.rule_id for row in rows])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame that ``from_table`` can load."""
        rules_with_ids = zip(self.rule_ids, self.rules)
        rows = [
            (rule_id, [test._asdict() for test in rule.tests], rule.weight)
            for rule_id, rule in rules_with_ids
        ]
        return create_literal_df(spark, rows, schema_to_ddl(SCHEMAS["risk_rules"]))

    def bounds(self) -> dict[str, set[float]]:
        """Return each feature's thresholds, which are the only values at which the score can change."""
        thresholds: dict[str, set[float]] = {
            feature: set() for feature in self.features
        }
        for rule in self.rules:
            for test in rule.tests:
                thresholds[test.feature] |= {test.above, test.upto} - {None}
        return thresholds

    def with_probability(self, df: DataFrame) -> DataFrame:
        is_small = sum(len(rule.tests) or 1 for rule in self.rules) <= MAX_TESTS_AS_SQL
        return df.withColumn(
            "p1",
            sigmoid(self._margin_in_sql() if is_small else self._margin_in_numpy()),
        )

    def _margin_in_sql(self) -> Column:
        def build_predicate(test: RuleTest) -> str:
            # Spark orders NaN above infinity, so always include an upper bound to reject NaN.
            upper = f"{quote(test.feature)} <= {double_literal(math.inf if test.upto is None else test.upto)}"
            return (
                upper
                if test.above is None
                else f"{quote(test.feature)} > {double_literal(test.above)} AND {upper}"
            )

        def build_sum(terms: list[str]) -> str:
            mid = len(terms) // 2
            return (
                f"({build_sum(terms[:mid])} + {build_sum(terms[mid:])})"
                if mid
                else terms[0]
            )

        terms = [
            f"IF({' AND '.join(map(build_predicate, rule.tests))}, {double_literal(rule.weight)}, 0D)"
            for rule in self.rules
            if rule.tests
        ]
        # The SQL lambda is deliberate: it excludes this projection from whole-stage codegen, which would put all
        # rules into one method too long for the JIT compiler. Split into small methods, they run 15 times faster.
        intercepts = ", ".join(
            [
                "0D",
                *(double_literal(rule.weight) for rule in self.rules if not rule.tests),
            ]
        )
        return expr(
            build_sum(
                [
                    f"aggregate(array({intercepts}), 0D, (total, weight) -> total + weight)",
                    *terms,
                ]
            )
        )

    def _margin_in_numpy(self) -> Column:
        matcher = RuleMatcher(self.rules, self.features)

        @arrow_udf("double")
        def margin(rows: pa.Array) -> pa.Array:
            chunks = matcher.chunks(to_matrix(rows))
            return pa.array(
                np.concatenate(
                    [matcher.margins(matcher.passed(chunk)) for chunk in chunks]
                )
            )

        return margin(double_array(self.features))


class RuleMatcher:
    """Matches rules against a batch of rows inside a task. Batches are matrices with the given ``columns``."""

    def __init__(self, rules: Sequence[Rule], columns: Sequence[str]):
        tests = list(dict.fromkeys(test for rule in rules for test in rule.tests))
        test_index = {test: index for index, test in enumerate(tests, 1)}
        column_index = {name: index for index, name in enumerate(columns)}
        self._column = np.array(
            [column_index[test.feature] for test in tests], dtype=int
        )
        self._above = np.array(
            [-np.inf if test.above is None else test.above for test in tests]
        )[:, None]
        self._unbounded = np.array([test.above is None for test in tests], dtype=bool)[
            :, None
        ]
        self._upto = np.array(
            [np.inf if test.upto is None else test.upto for test in tests]
        )[:, None]
        self._weights = np.array([rule.weight for rule in rules])
        # Test indices for each rule, padded with test 0, which every row passes.
        self._tests = np.zeros(
            (len(rules), max((len(rule.tests) for rule in rules), default=0)),
            dtype=np.int32,
        )
        for index, rule in enumerate(rules):
            self._tests[index, : len(rule.tests)] = [
                test_index[test] for test in rule.tests
            ]

    @staticmethod
    def chunks(rows: np.ndarray) -> list[np.ndarray]:
        """Split a batch into chunks small enough for their (rules, rows) matrices to fit in the CPU cache."""
        return np.array_split(rows, len(rows) // 256 + 1)

    def passed(self, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the passing tests, with shape (tests, rows)."""
        values = np.ascontiguousarray(rows.T)[self._column]
        in_range = ((values > self._above) | self._unbounded) & (values <= self._upto)
        return np.vstack([np.ones(len(rows), dtype=bool), in_range])

    def met(self, passed: np.ndarray) -> np.ndarray:
        """Return a mask of the matching rules, with shape (rules, rows)."""
        return passed[self._tests].all(axis=1)

    def margins(self, passed: np.ndarray) -> np.ndarray:
        """Return the log-odds of each row."""
        return np.einsum("r,rn->n", self._weights, self.met(passed))

    def factor(
        self, passed: np.ndarray, varied_columns: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Factor the rules that test any of ``varied_columns`` into a fixed part and a varying part.

        Returns two arrays of shape (affected rules, rows). ``fixed_weights`` holds a rule's weight where the row
        passes its tests on the other columns, and ``varied_mask`` is true where it passes those on the varied columns.
        If row i takes the varied values of row j, these rules add ``fixed_weights[:, i] @ varied_mask[:, j]`` to its
        log-odds, and all other rules are unaffected.
        """
        is_varied = np.append(False, np.isin(self._column, varied_columns))[self._tests]
        affected = is_varied.any(axis=1)
        tests = self._tests[affected]
        is_varied = is_varied[affected]
        fixed_weights = (
            passed[np.where(is_varied, 0, tests)].all(axis=1)
            * self._weights[affected, None]
        )
        return fixed_weights, passed[np.where(is_varied, tests, 0)].all(axis=1)
