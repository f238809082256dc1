"""Text quality rules run as a short-circuit cascade."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.llm.common import texts

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
# Documents on which rules are timed, and the most bytes of one.  The driver reads these few; the
# verdicts do not depend on them, only the order of the rules.
SAMPLE_ROWS = 1_000
SAMPLE_BYTES = 1 << 16


class Page:
    """One text and the measures its rules share, each computed when first asked for."""

    def __init__(self, data: bytes):
        self.data = data
        self.text = data.decode("utf-8", "replace")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.data) - len(self.data.translate(None, SPACE.encode())))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [x for x in self.text.split("\n") if x.strip(SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a run of five words that the text holds at least twice."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, self.n_words)
        code, base = ids[:n].copy(), len(number)
        for i in range(1, WINDOW):
            if code.max() > (1 << 62) // base:  # keep codes exact: number the distinct ones anew
                code = np.unique(code, return_inverse=True)[1]
            code = code * base + ids[i:i + n]
        order = np.argsort(code, kind="stable")
        same = code[order[1:]] == code[order[:-1]]
        twice = np.zeros(n, bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        reach = np.zeros(self.n_words, bool)
        for i in range(WINDOW):
            reach[i:i + n] |= twice
        return int(reach.sum())


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[Page], bool]


def _shouts(p: Page) -> bool:
    return sum(len(w) > 1 and w.isupper() for w in p.words) > 0.4 * p.n_words


def _stutters(p: Page) -> bool:
    return sum(map(bytes.__eq__, p.words, p.words[1:])) > 0.3 * p.n_words


def _repeats_lines(p: Page) -> bool:
    return p.n_dup_lines >= 3 and p.n_dup_lines > 0.3 * (p.text.count("\n") + 1)


RULES = (
    Rule("few_words", lambda p: p.n_words < 10),
    Rule("repeated_words", lambda p: 100 * p.n_repeat_words > 20 * p.n_words),
    Rule("symbols", lambda p: p.n_symbols > 0.3 * p.n_words),
    Rule("repeated_lines", _repeats_lines),
    Rule("stutter", _stutters),
    Rule("word_length", lambda p: not 2 * p.n_words <= p.word_chars <= 25 * p.n_words),
    Rule("upper_case", _shouts),
)


def order_rules(sample: list[bytes], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules, those first that reject the most of what is left per second they take.

    Every rule runs alone on every text of the sample.  Rules are then taken greedily, so one
    that only repeats an earlier rule's rejections moves back.
    """
    left, spent = Counter(), [1e-9] * len(rules)
    for data in sample:
        verdicts = 0
        for i, r in enumerate(rules):
            page = Page(data)  # a fresh one, so the rule pays for the measures it needs
            began = time.perf_counter()
            verdicts |= bool(r.rejects(page)) << i
            spent[i] += time.perf_counter() - began
        left[verdicts] += 1
    order, todo = [], list(range(len(rules)))
    while todo:
        gain = {i: sum(n for v, n in left.items() if v >> i & 1) / spent[i] for i in todo}
        best = max(todo, key=lambda i: (gain[i], -spent[i]))
        order.append(rules[best])
        todo.remove(best)
        left = {v: n for v, n in left.items() if not v >> best & 1}
    return tuple(order)


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = (),
                     sample_rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Run the rules over every text and stop at the first that rejects it.

    Returns one row per input row: ``doc_id``, the ``measures`` asked for (integer
    attributes of :class:`Page`, computed for every text), ``kept`` and ``rejected_by``, the
    rule that ended the cascade (null when kept; where several rules reject a text, which
    of them is named depends on their order).  A null or empty text has no words.  Other
    columns of ``docs`` are not read.
    """
    data = texts(docs, id_col, text_col)
    sample = data.where(F.octet_length("text") <= SAMPLE_BYTES).select("text").take(sample_rows)
    ordered = order_rules([r.text.encode() for r in sample], rules)
    arrow = pa.schema([("doc_id", pa.int64()), *[(m, pa.int64()) for m in measures],
                       ("kept", pa.bool_()), ("rejected_by", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            named, numbers = [], [[] for _ in measures]
            for text in b.column(1).cast(pa.binary()).to_pylist():
                page = Page(text)
                for out, m in zip(numbers, measures):
                    out.append(getattr(page, m))
                named.append(next((r.name for r in ordered if r.rejects(page)), None))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(x, pa.int64()) for x in numbers],
                 pa.array([n is None for n in named], pa.bool_()), pa.array(named, pa.string())], schema=arrow)

    cols = "".join(f"{m} long, " for m in measures)
    return data.mapInArrow(run, f"doc_id long, {cols}kept boolean, rejected_by string")
