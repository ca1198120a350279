"""Rule-based quality filtering as a cascade.

Every rule is timed and its rejections counted on a sample.  Documents then
meet the rules in the order of rejections per second, and a rejected document
meets no further rule.  The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.common import map_batches, packed_rows, with_fields

WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"


class TextStats:
    """Counts of one text, each computed when first asked for."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()  # bytes split at ASCII white space only

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.text.split("\n") if x.strip(WHITE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur twice or more."""
        if self.n_words < 4:
            return 0
        known: dict[bytes, int] = {}
        w = np.fromiter((known.setdefault(x, len(known)) for x in self.words), np.int64, self.n_words)
        _, pair = np.unique(w[:-2] * len(known) + w[1:-1], return_inverse=True)
        _, window, count = np.unique(pair * len(known) + w[2:], return_inverse=True, return_counts=True)
        repeated = count[window] > 1
        inside = np.zeros(self.n_words, bool)
        for k in range(3):
            inside[k:self.n_words - 2 + k] |= repeated
        return int(inside.sum())


Rule = Callable[[TextStats], bool]

BASE_RULES: dict[str, Rule] = {
    "too_short": lambda t: t.n_words < 50,
    "repeats_itself": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
}
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda t: 5 * t.n_symbols > t.n_words,
    "word_length": lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words,
    "repeated_lines": lambda t: 2 * t.n_dup_lines > len(t.lines),
}


def cascade_order(rows: DataFrame, rules: dict[str, Rule], sample_rows: int) -> list[str]:
    """Rule names by rejections per second, as measured on at most ``sample_rows`` documents."""
    def measure(batches):
        spent, rejected = dict.fromkeys(rules, 1e-9), dict.fromkeys(rules, 0)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for name, rule in rules.items():
                    stats, began = TextStats(text), time.perf_counter()
                    rejected[name] += bool(rule(stats))
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(list(rules)), pa.array(list(spent.values())), pa.array(list(rejected.values()))],
                                         names=["rule", "seconds", "rejected"])

    found = rows.select("text").limit(sample_rows).mapInArrow(measure, "rule string, seconds double, rejected long") \
        .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()
    gain = {r.rule: r.gain for r in found}
    return sorted(rules, key=lambda name: -gain.get(name, 0))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Rule] = RULES,
                  sample_rows: int = 2000, measures: list[str] = ()) -> DataFrame:
    """``id``, ``row``, ``text``, ``kept`` (no rule rejects) and any ``measures`` (names of TextStats counts).

    A null or empty text has no words and fails the length rule; repeated rows
    are judged each; an empty table gives no rows.
    """
    rows = packed_rows(docs, id_col, text_col)
    order = [rules[name] for name in cascade_order(rows, rules, sample_rows)]

    def each(batch):
        texts = batch.column("text").to_pylist()
        kept, counts = [], [[] for _ in measures]
        for text in texts:
            stats = TextStats(text)
            kept.append(not any(rule(stats) for rule in order))
            for values, name in zip(counts, measures):
                values.append(getattr(stats, name))
        return {c: batch.column(c) for c in ("id", "row", "text")} | {"kept": kept} | {
            name: pa.array(values, pa.int64()) for name, values in zip(measures, counts)}

    return map_batches(rows, with_fields(rows, ["id", "row", "text"], ", ".join(["kept boolean", *(f"{m} long" for m in measures)])),
                       lambda: each)
