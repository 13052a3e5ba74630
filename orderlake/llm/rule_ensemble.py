"""A quality classifier built from a small set of interpretable rules.

See Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008. Shallow trees are trained
on statistics of labelled texts, the path to each node becomes a conjunctive rule, and a lasso
logistic regression selects the predictive rules. These compile to a single column expression, so
scoring needs no model on the executors, no Python and no shuffle.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    expr,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.columns import (
    count_repeats,
    evaluate_once,
    non_blank_lines,
    null_to_empty,
    words,
)
from orderlake.llm.corpus import sample_labelled_documents
from orderlake.sources.scratch import materialize

MAX_TRAINING_DOCUMENTS = 20_000
MIN_SCORE = 0.5


class Condition(NamedTuple):
    """A predicate comparing a statistic to a threshold: `>` if `above`, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Build an expression for the probability that `text` is good. Null is treated as empty."""

        def evaluate_condition(condition: Condition, statistics: Column) -> Column:
            compare = operator.gt if condition.above else operator.le
            return compare(statistics[condition.statistic], condition.threshold)

        def compute_log_odds(statistics: Column) -> Column:
            total = lit(self.intercept)
            for rule, weight in self.weights.items():
                matches = reduce(
                    operator.and_,
                    [evaluate_condition(cond, statistics) for cond in rule],
                )
                total += when(matches, weight).otherwise(0.0)
            return total

        return 1 / (1 + exp(-evaluate_once(text_statistics(text), compute_log_odds)))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {_rule_to_sql(rule)}" for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def text_statistics(text: Column | str) -> Column:
    """Return a struct of language-agnostic, document-level statistics. No field is ever null."""
    text = null_to_empty(text)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def build_statistics(tokens: Column, lines: Column, word_chars: Column) -> Column:
        n_words = size(tokens)
        adjacent_duplicates = F.filter(
            tokens, lambda word, i: word == get(tokens, i + 1)
        )
        statistics = {
            "words": n_words.cast("double"),
            "word_length": safe_divide(word_chars, n_words),
            "line_length": safe_divide(n_words, size(lines)),
            "repeated_words": safe_divide(count_repeats(tokens), n_words),
            "repeated_lines": safe_divide(count_repeats(lines), size(lines)),
            "stutters": safe_divide(size(adjacent_duplicates), n_words),
            "capitals": safe_divide(count_chars(r"\p{Lu}+"), word_chars),
            "digits": safe_divide(count_chars("[0-9]+"), word_chars),
            "stops": safe_divide(count_chars("[.,!?;:]+"), n_words),
            "symbols": safe_divide(count_chars(r"[#$%&*+/<=>@\\^_{|}~]+"), word_chars),
        }
        return struct(*[value.alias(name) for name, value in statistics.items()])

    def compute_from_tokens(tokens: Column) -> Column:
        word_chars = length(concat_ws("", tokens)).alias("letters")
        inputs = struct(non_blank_lines(text).alias("lines"), word_chars)
        return evaluate_once(
            inputs, lambda x: build_statistics(tokens, x["lines"], x["letters"])
        )

    return evaluate_once(words(text), compute_from_tokens)


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    n_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit rules that predict `labels.quality` from the `text` of up to `max_documents` documents.

    A higher lasso `penalty` selects fewer rules. Unless both classes are present and some statistic
    separates them, the model has no rules and scores every text with the smoothed fraction of
    positive labels, or 0.5 if there are no labels.
    """
    sample = sample_labelled_documents(documents, labels, max_documents)
    label = (col("quality") > 0).cast("double").alias("label")
    featurized = materialize(
        sample.select("doc_id", label, text_statistics("text").alias("of"))
    )
    feature_names = featurized.schema["of"].dataType.names
    # The trees sample rows by position, so a fixed order makes training reproducible.
    ordered = (
        featurized.distinct().orderBy(xxhash64("doc_id", "of")).limit(max_documents)
    )
    examples = materialize(ordered.select("label", "of.*")).coalesce(1)

    n_examples, n_positive = examples.select(
        count("*"), count_if(col("label") == 1)
    ).first()
    prior = RuleEnsemble(math.log((n_positive + 1) / (n_examples - n_positive + 1)), {})
    if n_positive in (0, n_examples):
        return prior

    def assemble_features(expressions: list[str]) -> DataFrame:
        values = expr(f"cast(array({', '.join(expressions)}) as array<double>)")
        return examples.select("label", array_to_vector(values).alias("features"))

    estimator = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=0
    )
    forest = estimator.fit(assemble_features(feature_names))
    roots = [tree._java_obj.rootNode() for tree in forest.trees]
    candidates = {
        rule for root in roots for rule in _iter_decision_paths(root, feature_names, ())
    }
    if not candidates:
        return prior
    rules = _deduplicate_rules(candidates, examples)
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=60, tol=1e-5
    )
    model = lasso.fit(assemble_features([_rule_to_sql(rule) for rule in rules]))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_documents(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` label (1 if the score is at least 0.5).

    The score depends only on `text`, and null is treated as empty. Rows with null or duplicate ids
    are scored independently, other columns are ignored, and empty input produces no rows.
    """
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def filter_by_quality_score(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns."""
    return documents.filter(model.score("text") >= min_score)


def _iter_decision_paths(
    node: Any, feature_names: list[str], path: Rule
) -> Iterator[Rule]:
    """Yield the decision path to each descendant of a Spark ML tree node."""
    if node.numDescendants() == 0:
        return
    split = node.split()
    statistic = feature_names[split.featureIndex()]
    threshold = split.threshold()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        # A deeper split on the same statistic and direction is always the tighter bound.
        others = [
            cond for cond in path if (cond.statistic, cond.above) != (statistic, above)
        ]
        rule = tuple(sorted([*others, Condition(statistic, above, threshold)]))
        yield rule
        yield from _iter_decision_paths(child, feature_names, rule)


def _deduplicate_rules(candidates: set[Rule], examples: DataFrame) -> list[Rule]:
    """Among rules that split the examples identically, keep those with the fewest conditions.

    The lasso would spread the weight across equivalent rules, and redundant conditions only hurt
    generalization. Each side of a split is fingerprinted by the XOR of its row hashes.
    """
    rules = sorted(candidates, key=lambda rule: (len(rule), rule))
    matches = expr(
        f"posexplode(array({', '.join(map(_rule_to_sql, rules))})) AS (rule, holds)"
    )
    hashed = examples.withColumn("mark", xxhash64(monotonically_increasing_id()))
    fingerprints = (
        hashed.select("mark", matches).groupBy("rule", "holds").agg(bit_xor("mark"))
    )
    splits = defaultdict(set)
    for rule_index, _, fingerprint in fingerprints.collect():
        splits[rule_index].add(fingerprint)
    min_conditions: dict[frozenset, int] = {}
    return [
        rule
        for rule_index, rule in enumerate(rules)
        if min_conditions.setdefault(frozenset(splits[rule_index]), len(rule))
        == len(rule)
    ]


def _rule_to_sql(rule: Rule) -> str:
    return " and ".join(map(str, rule))
