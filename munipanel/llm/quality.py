"""Rule-based quality filtering using a ledger of per-document metrics and failure bitmasks.

``ledger`` is the only step that reads the text, and it requires no shuffle. Each row is a few dozen
bytes, so applying a new policy or running ablations on a stored ledger is cheap. All logic uses
native Spark SQL expressions; no Python runs on the executors.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 3

# Rule name -> failure condition. Append only: a rule's position is its bit in stored ledgers.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 20 * n_words",
    "capitals": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "some_repeated_words": "100 * n_repeat_words > 20 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 20 * n_lines",
    "short_lines": "n_words < 5 * n_lines",
    "many_words": "n_words > 100000",
}

BASE_RULES = ("few_words", "repeated_words")
_JUNK_RULES = (
    "repeated_lines",
    "symbols",
    "capitals",
    "few_letters",
    "short_words",
    "long_words",
)
_STRICT_RULES = (
    "some_repeated_words",
    "some_repeated_lines",
    "short_lines",
    "many_words",
)

# Rules enforced by each policy version. Released versions must not change.
POLICIES = {
    1: BASE_RULES,
    2: BASE_RULES + _JUNK_RULES,
    3: BASE_RULES + _JUNK_RULES + _STRICT_RULES,
}
DEFAULT_POLICY = 2


def rules_to_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum({1 << list(RULES).index(rule) for rule in rules})


def ledger(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics and ``failure_bits`` for each row of ``docs``.

    n_words, n_lines: words delimited by ASCII whitespace, and lines with at least one word.
    word_chars, n_letters, n_capitals, n_symbols: code points in words, in total and by class.
    n_dup_lines: non-blank lines that duplicate an earlier line.
    n_repeat_words: words covered by a repeated word trigram, including its first occurrence.

    Null and empty texts have all-zero metrics and so fail ``few_words``. Metrics cover the full
    text and take O(n log n) time. A value exactly at a rule's threshold passes. Duplicate rows and
    null ``doc_id`` values are preserved. Empty input returns no rows.
    """
    return _with_quality_metrics(docs, F.col("doc_id"))


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write the ledger for ``docs`` as Parquet to the new directory ``path`` and read it back."""
    ledger_df = ledger(docs)
    ledger_df.write.parquet(path)
    return docs.sparkSession.read.schema(ledger_df.schema).parquet(path)


def apply_policy(ledger_df: DataFrame, version: int = DEFAULT_POLICY) -> DataFrame:
    """Evaluate a policy on a ledger, adding ``base_failed``, ``kept`` and ``policy_version``."""
    return ledger_df.withColumns(
        {
            "base_failed": _failure_bits(BASE_RULES) != 0,
            "kept": _failure_bits(POLICIES[version]) == 0,
            "policy_version": F.lit(version),
        }
    )


def filter_by_policy(docs: DataFrame, version: int = DEFAULT_POLICY) -> DataFrame:
    """Keep the rows of ``docs`` that pass the policy, preserving all columns without a join."""
    ledger_df = _with_quality_metrics(docs, F.struct("*").alias("document"))
    return apply_policy(ledger_df, version).filter("kept").select("document.*")


def compute_ablations(ledger_df: DataFrame) -> DataFrame:
    """Compute rule ablation statistics, with one row per ``policy_version`` and ``rule``.

    n_documents, n_kept: total ledger rows, and rows that pass the full policy.
    n_failed: rows that fail the rule.
    n_recovered, words_recovered: rows that fail only this rule, and their total word count.
    always_with, ever_with: bitmasks of the policy's rules failed by all, or any, failing rows.

    The ledger is pre-aggregated by failure bitmask. An empty ledger returns no rows.
    """
    mask_counts = ledger_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(rules_to_bitmask(rules)).alias("enforced"),
            F.lit(rules_to_bitmask([rule])).alias("bit"),
        )
        for version, rules in POLICIES.items()
        for rule in rules
    ]
    failed_bits = F.col("failure_bits").bitwiseAND(F.col("enforced"))
    fails_rule = failed_bits.bitwiseAND(F.col("bit")) != 0
    fails_only_rule = failed_bits == F.col("bit")

    def sum_if(condition: Column, column: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        mask_counts.select("*", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum("documents").alias("n_documents"),
            sum_if(failed_bits == 0).alias("n_kept"),
            sum_if(fails_rule).alias("n_failed"),
            sum_if(fails_only_rule).alias("n_recovered"),
            sum_if(fails_only_rule, "words").alias("words_recovered"),
            F.bit_and(F.when(fails_rule, failed_bits)).alias("always_with"),
            F.bit_or(F.when(fails_rule, failed_bits)).alias("ever_with"),
        )
    )


def _failure_bits(rules: Iterable[str]) -> Column:
    return F.col("failure_bits").bitwiseAND(rules_to_bitmask(rules))


def _with_quality_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    # Use a generator to block predicate pushdown. Pushing a filter through a projection copies
    # its expressions, which would recompute the metrics for every rule.
    metrics = F.inline(F.array(_quality_metrics(F.coalesce(F.col("text"), F.lit("")))))
    bits = [
        F.expr(condition).cast("long") * rules_to_bitmask([rule])
        for rule, condition in RULES.items()
    ]
    return docs.select(passthrough_col, metrics).withColumn(
        "failure_bits", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )


def _quality_metrics(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column, word_chars: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _let(
        all_words,
        lambda words: _let(
            F.struct(
                nonblank_lines.alias("lines"),
                F.length(F.array_join(words, "")).alias("chars"),
            ),
            lambda precomputed: build_metrics(
                words, precomputed["lines"], precomputed["chars"]
            ),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are first sorted as integer keys (hash in the high bits, position in the low bits).
    Only those with a duplicate hash are compared as text, which keeps the count exact while
    building almost no strings for typical prose.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("at")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0))
    )
    keys = F.transform(
        start_words, lambda _, i: F.shiftleft(F.xxhash64(*get_ngram(i)), 32) + i
    )
    candidates = _find_duplicates(keys, lambda key: F.shiftright(key, 32))
    duplicates = _find_duplicates(
        F.transform(candidates, decode_key), lambda ngram: ngram["text"]
    )
    covered_positions = F.transform(
        duplicates,
        lambda ngram: F.array(
            *(ngram["at"] + offset for offset in range(WINDOW_WORDS))
        ),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. Items must sort primarily by that key."""
    return _let(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (
                (key(item) == key(F.get(sorted_items, i - 1)))
                | (key(item) == key(F.get(sorted_items, i + 1)))
            ),
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), body)[0]
