"""Quality rules that produce text metrics and a failure bitmask, using only Spark SQL functions.

Scanning the texts is the expensive step, so it runs once and needs no shuffle. A separate,
versioned *policy* decides which failures reject a document. Applying any policy to stored results,
or measuring each rule's impact, takes only bitwise operations.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.llm.columns import WORD_PATTERN, row_struct, sanitize_text, words

# Failure conditions. A rule's position is its bit in stored results, so add new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}

PHRASE_WORDS = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
TERMINAL_PUNCTUATION_PATTERN = (
    r"""[.!?"'\u2026\u201D\u00BB\u3002][\x20\x09\x0B-\x0D]*+(\n|\z)"""
)


def rule_mask(*names: str) -> int:
    """Return the bitmask of the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents with any ``fatal`` failure or more than ``tolerated`` ``minor`` failures."""

    version: int
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        minor_failures = F.bit_count(failed_bits.bitwiseAND(self.minor))
        return (failed_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = QualityPolicy(version=1, fatal=rule_mask("few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    | rule_mask("many_symbols", "few_letters", "mostly_capitals"),
    minor=rule_mask(
        "many_words", "short_words", "long_words", "repeated_lines", "unfinished_lines"
    ),
    tolerated=1,
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the text metrics and ``failed_bits`` for each row.

    A null or empty text scores zero on every metric and fails only ``few_words``. A text of n words
    takes O(n log n) time, however repetitive it is.
    """
    return _evaluate_rules(docs, F.col("doc_id"))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    is_kept = policy.keeps(F.col("failed_bits"))
    return rule_results.withColumns(
        {"kept": is_kept, "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unchanged and with duplicates preserved."""
    return (
        _evaluate_rules(docs, row_struct())
        .where(policy.keeps(F.col("failed_bits")))
        .select("row.*")
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Measure the impact of each ``rule`` under ``policy``. Empty input yields no rows.

    ``n_failed`` counts the documents that fail the rule. ``n_rescued`` and ``words_rescued`` count
    the additional documents and words that would pass if it were disabled. ``always_with`` and
    ``ever_with`` are bitmasks of the rules failed by all and by any of its failing documents,
    respectively, or null if no document fails it.
    """
    failure_patterns = rule_results.groupBy("failed_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(rule_mask(name)).alias("bit"))
        for name in RULES
    ]
    failed_bits = F.col("failed_bits")
    rule_bit = F.col("bit")
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0
    newly_passes = (
        fails_rule
        & ~policy.keeps(failed_bits)
        & policy.keeps(failed_bits.bitwiseXOR(rule_bit))
    )
    by_rule = failure_patterns.select("*", F.inline(F.array(*rules))).groupBy(
        "rule", "bit"
    )
    return by_rule.agg(
        F.sum(F.when(fails_rule, F.col("n_docs")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(newly_passes, F.col("n_docs")).otherwise(0)).alias("n_rescued"),
        F.sum(F.when(newly_passes, F.col("n_words")).otherwise(0)).alias(
            "words_rescued"
        ),
        F.bit_and(F.when(fails_rule, failed_bits)).alias("always_with"),
        F.bit_or(F.when(fails_rule, failed_bits)).alias("ever_with"),
    )


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Evaluate the rules, emitting metrics via a generator so later filters cannot recompute them."""
    texts = docs.select(
        passthrough_col, F.explode(F.array(sanitize_text())).alias("text")
    )
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = F.struct(words(text).alias("words"), lines.alias("lines"))
    metrics = _let(
        tokenized,
        lambda parts: _compute_text_metrics(text, parts["words"], parts["lines"]),
    )
    with_metrics = texts.select(texts.columns[0], F.inline(F.array(metrics)))
    bits = (
        F.expr(condition).cast("bigint") * rule_mask(name)
        for name, condition in RULES.items()
    )
    return with_metrics.withColumn("failed_bits", reduce(operator.add, bits))


def _compute_text_metrics(text: Column, all_words: Column, lines: Column) -> Column:
    word_chars = F.length(F.concat_ws("", all_words))
    metrics = {
        "n_words": F.size(all_words),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_phrase_words(all_words),
        "n_letters": word_chars - F.regexp_count(text, F.lit(NON_LETTER_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_finished_lines": F.regexp_count(text, F.lit(TERMINAL_PUNCTUATION_PATTERN)),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _count_repeated_phrase_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is packed into an integer, with its hash in the high bits and its position in the
    low bits, which is far cheaper to sort than a string. Only the few n-grams that share a hash are
    then sorted by their text, which rules out hash collisions and makes the count exact.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [all_words[pos + offset] for offset in range(PHRASE_WORDS)]

    def encode_ngram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos)

    def decode_ngram(code: Column) -> Column:
        pos = code.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("phrase"), pos.alias("at")
        )

    codes = F.transform(
        F.sequence(F.lit(0), F.size(all_words) - PHRASE_WORDS), encode_ngram
    )
    candidates = _items_with_duplicate_keys(codes, lambda code: F.shiftright(code, 32))
    duplicates = _items_with_duplicate_keys(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    covered_positions = F.transform(
        duplicates["at"], lambda pos: F.sequence(pos, pos + (PHRASE_WORDS - 1))
    )
    count = F.size(F.array_distinct(F.flatten(covered_positions)))
    return F.when(F.size(all_words) > PHRASE_WORDS, count).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose ``key`` is not unique. Sorting ``items`` must order them by ``key``."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, idx: (key(item) == key(F.get(sorted_items, idx - 1)))
            | (key(item) == key(F.get(sorted_items, idx + 1))),
        )

    return _let(F.sort_array(items), keep_adjacent_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
