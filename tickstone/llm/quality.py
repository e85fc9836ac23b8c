"""Quality rules as a short-circuit cascade: the rules that reject most per unit of work run first."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstone.llm import arrays
from tickstone.llm import text_measures as measures
from tickstone.llm.corpus import sanitize_text

Measure = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets the values of the measures in ``needs`` and says which texts fail."""

    name: str
    needs: tuple[Measure, ...]
    rejects: Callable[..., np.ndarray]


TOO_SHORT = Rule("too_short", (measures.n_words,), lambda words: words < 20)
REPETITIVE = Rule(
    "repetitive",
    (measures.n_repeat_words, measures.n_words),
    lambda repeated, words: 100 * repeated > 30 * words,
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbols",
        (measures.n_symbols, measures.n_words),
        lambda symbols, words: 10 * symbols > words,
    ),
    Rule(
        "repeated_lines",
        (measures.n_dup_lines, measures.n_lines),
        lambda again, lines: 2 * again > lines,
    ),
    Rule(
        "shouting",
        (measures.n_shouted_words, measures.n_words),
        lambda shouted, words: 2 * shouted > words,
    ),
    Rule(
        "stuttering",
        (measures.n_stuttered_words, measures.n_words),
        lambda again, words: 3 * again > words,
    ),
    Rule(
        "odd_word_length",
        (measures.word_chars, measures.n_words),
        lambda chars, words: (chars < 2 * words) | (chars > 15 * words),
    ),
)


@dataclass(frozen=True)
class Profile:
    """What a sample showed: each measure's CPU ``seconds``, and how many ``rows`` fail each set of rules."""

    seconds: Mapping[Measure, float]
    rows: Mapping[frozenset[str], int]


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """``doc_id``, the measures in ``report``, ``rejected_by`` and ``kept`` for every row.

    A row is kept if no rule rejects it. A sample of about ``sample_rows`` rows only decides the order of
    the rules, and with it which of several broken rules ``rejected_by`` names.

    A null or empty text measures 0 throughout, so the default rules reject it. Repeated rows and rows
    without an id are judged like any other.
    """
    return run_cascade(
        docs,
        order_rules(rules, profile_rules(docs, rules, sample_rows), report),
        report,
    )


def profile_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int) -> Profile:
    """Run every rule on a sample from all over the table, and time every measure."""
    needed = list(dict.fromkeys(measure for rule in rules for measure in rule.needs))

    def try_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            values, seconds = {}, []
            for measure in needed:
                started = time.thread_time()
                values[measure] = measure(batch["text"])
                seconds.append((time.thread_time() - started) / len(batch))
            failed = np.column_stack(
                [rule.rejects(*map(values.get, rule.needs)) for rule in rules]
            )
            yield pa.record_batch(
                {"failed": failed.tolist(), "seconds": [seconds] * len(batch)}
            )

    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0).select(
        sanitize_text().alias("text")
    )
    outcomes = (
        sample.mapInArrow(try_all, "failed array<boolean>, seconds array<double>")
        .groupBy("failed")
        .agg(
            F.count("*"),
            F.array(
                *(F.sum(F.col("seconds")[number]) for number in range(len(needed)))
            ),
        )
        .collect()
    )
    return Profile(
        {
            measure: sum(seconds[number] for _, _, seconds in outcomes)
            for number, measure in enumerate(needed)
        },
        {
            frozenset(rule.name for rule, fails in zip(rules, failed) if fails): rows
            for failed, rows, _ in outcomes
        },
    )


def order_rules(
    rules: Sequence[Rule], profile: Profile, free: Sequence[Measure] = ()
) -> list[Rule]:
    """Again and again, take the rule with the most rejections per second; of equals, the first given.

    Only rows that the earlier rules let through count, and only measures that are not yet known.
    """
    waiting = list(rules)
    ordered = []
    known = set(free)
    passing = dict(profile.rows)

    def rejections_per_second(rule: Rule) -> float:
        rejections = sum(
            rows for failed, rows in passing.items() if rule.name in failed
        )
        return rejections / max(
            sum(profile.seconds[measure] for measure in set(rule.needs) - known), 1e-9
        )

    while waiting:
        best = max(waiting, key=rejections_per_second)
        waiting.remove(best)
        ordered.append(best)
        known.update(best.needs)
        passing = {
            failed: rows for failed, rows in passing.items() if best.name not in failed
        }
    return ordered


def run_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Apply ``rules`` in order, without a shuffle. A measure not in ``report`` sees no rejected text."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            texts, passing = batch["text"], np.arange(len(batch))
            reported = {measure: measure(texts) for measure in report}
            values, rejected_by = dict(reported), np.full(len(batch), None, object)
            for rule in rules:
                if not len(passing):
                    break
                values |= {
                    measure: measure(texts.take(passing))
                    for measure in rule.needs
                    if measure not in values
                }
                fails = rule.rejects(*map(values.get, rule.needs))
                rejected_by[passing[fails]] = rule.name
                passing, values = passing[~fails], {
                    measure: counts[~fails] for measure, counts in values.items()
                }
            columns = {
                measure.__name__: pa.array(counts, pa.int64())
                for measure, counts in reported.items()
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **columns,
                    "rejected_by": pa.array(rejected_by, "str"),
                }
            )

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{measure.__name__} long" for measure in report),
            "rejected_by string",
        ]
    )
    judged = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(judge, schema)
    return judged.withColumn("kept", F.isnull("rejected_by"))
