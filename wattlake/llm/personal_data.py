"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms.  The same number often returns in the document in another form
that no pattern covers.  The random field labels every token that holds a digit
or an @; a number written in groups is one token.  Neighbouring tokens share a
potential, and so do distant tokens that are equal or end in the same digits.  Loopy message passing carries the labels of
pattern matches to them, and tokens whose label becomes near certain are added.

All potentials are estimated piece by piece from pattern matches over the whole
corpus: how often each token shape, each pair of neighbours and each pair of
similar tokens has which labels.  The patterns miss just the other forms of a
number, so similar tokens count only where patterns match both.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1     # 0: none of them

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
# Digit groups with single blanks between them, else anything up to a blank that holds a digit or @.
TOKEN = re.compile(r"""(?<!\S)(?:[+(]{0,2}[0-9][0-9().-]*+(?:[ ][(]?[0-9][0-9().-]*+)+(?=[,;:!?"')\]]*+(?!\S))"""
                   r"|[^\s0-9@]*+[0-9@]\S*)")
NOT_DIGIT = re.compile(r"[^0-9]+")
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"[0-9]+")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches, by kind, then start.

    Each kind is matched from left to right without overlaps.  A match that fails
    its check is dropped, and the search goes on behind it.
    """
    spans, end, last = [], 0, 0
    at = text.find("@")
    while at >= 0:
        # The name before an @ holds no other @, so no stretch of text is read twice.
        name = text[max(end, last):at]
        size = len(name) - len(name.rstrip(LOCAL))
        if size and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((1, at - size, end))
        last = at + 1
        at = text.find("@", max(end, last))
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split(".")):
            spans.append((2, *match.span()))
    for kind, pattern, low, high in ((3, CARD, 16, 19), (4, PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = NOT_DIGIT.sub("", match[0])
            if low <= len(digits) <= high and (kind == 4 or luhn(digits)):
                spans.append((kind, *match.span()))
    return spans


def shape(token: str) -> str:
    """A token's form: letters as one a, digits as their number.  Of a long form, the digest."""
    form = DIGITS.sub(lambda m: f"{min(len(m[0]), 20)}d", LETTERS.sub("a", token))
    return form if len(form) <= 80 else xxhash.xxh3_128_hexdigest(form.encode("utf-8", "surrogatepass"))


class Tokens:
    """A document's tokens with a digit or @, their labels by the patterns, and the links between them."""

    def __init__(self, text: str, spans: list[tuple[int, int, int]]):
        found = [m.span() for m in TOKEN.finditer(text)]
        self.start, self.end = (np.array([f[k] for f in found], np.int64) for k in (0, 1))
        self.words = [text[a:b] for a, b in found]
        self.label = np.zeros(len(found), np.int64)
        for kind, start, end in reversed(spans):
            self.label[np.searchsorted(self.end, start, "right"):np.searchsorted(self.start, end, "left")] = kind
        self.chain = np.flatnonzero([text[a:b].isspace() and b - a < 3 for a, b in zip(self.end, self.start[1:])])
        # Each token is tied to the next one that is equal or ends in the same seven digits.
        latest: dict[str, int] = {}
        skips = []
        for k, word in enumerate(self.words):
            digits = NOT_DIGIT.sub("", word)
            key = digits[-7:] if len(digits) >= 7 else word.strip(".,;:()[]<>\"'").lower()
            if len(key) >= 5:
                if key in latest:
                    skips.append((latest[key], k))
                latest[key] = k
        self.skips = np.array(skips, np.int64).reshape(-1, 2)


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each shape has each label, and neighbours and similar tokens each pair of labels."""
    for batch in batches:
        seen: Counter[tuple[str, int, int]] = Counter()
        for text in batch.column("text"):
            if MARKED.search(text := text.as_py()):
                tokens = Tokens(text, pattern_spans(text))
                label = tokens.label.tolist()
                seen.update((shape(word), y, 0) for word, y in zip(tokens.words, label))
                seen.update(("\nchain", label[k], label[k + 1]) for k in tokens.chain)
                seen.update(("\nskip", label[a], label[b]) for a, b in tokens.skips if label[a] and label[b])
        rows = [*zip(*seen)] or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows[0], pa.string()), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.int32()),
             pa.array(seen.values(), pa.int64())], ["shape", "label", "other", "n"])


class LabelField:
    """Potentials of the random field and their use on one document."""

    def __init__(self, shapes: dict[str, np.ndarray], chain: np.ndarray, skip: np.ndarray, agreement: float):
        prior = np.r_[4.0, np.full(LABELS - 1, 0.05)]
        self.unseen = prior / prior.sum()
        self.shapes = {name: (n + prior) / (n + prior).sum() for name, n in shapes.items()}

        # How much more often two labels are neighbours than by chance, alike in both directions.
        pairs = chain + chain.T + 1.0
        share = pairs / pairs.sum()
        self.chain = np.clip(share / np.outer(share.sum(axis=0), share.sum(axis=1)), 0.02, 50.0)

        # The odds that similar tokens are of one kind; what is known beforehand weighs as much as one pair apart.
        same = np.trace(skip)
        self.skip = np.where(np.eye(LABELS, dtype=bool), (same + agreement) / (skip.sum() - same + 1), 1.0)

    def beliefs(self, tokens: Tokens, turns: int = 12) -> np.ndarray:
        """Label probabilities of each token; tokens in pattern matches keep their label."""
        own = np.array([self.shapes.get(shape(word), self.unseen) for word in tokens.words])
        sure = tokens.label > 0
        own[sure] = np.eye(LABELS)[tokens.label[sure]] + 1e-12
        edges = np.concatenate([np.stack([tokens.chain, tokens.chain + 1], axis=1), tokens.skips])
        if not len(edges):
            return own
        bond = np.concatenate([np.broadcast_to(self.chain, (len(tokens.chain), LABELS, LABELS)),
                               np.broadcast_to(self.skip, (len(tokens.skips), LABELS, LABELS))])
        source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
        bond, back = np.concatenate([bond, bond]), np.roll(np.arange(len(source)), len(edges))
        message, logs = np.zeros((len(source), LABELS)), np.log(own)
        for _ in range(turns):
            total = logs.copy()
            np.add.at(total, target, message)
            sent = total[source] - message[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            fresh = np.log(np.einsum("el,elm->em", sent, bond))
            fresh -= fresh.max(axis=1, keepdims=True)
            moved = np.abs(fresh - message).max()
            message = 0.5 * message + 0.5 * fresh
            if moved < 1e-3:
                break
        total = logs.copy()
        np.add.at(total, target, message)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)

    def more_spans(self, text: str, spans: list[tuple[int, int, int]], certainty: float) -> list[tuple[int, int, int]]:
        """Spans of neighbouring tokens outside the patterns that are almost certainly of one kind."""
        tokens = Tokens(text, spans)
        if tokens.label.all():
            return []
        belief = self.beliefs(tokens)
        kind = np.where(belief.max(axis=1) >= certainty, belief.argmax(axis=1), 0)
        kind[tokens.label > 0] = 0
        joined, found = set(tokens.chain.tolist()), []
        for k in np.flatnonzero(kind):
            if found and k - 1 in joined and kind[k - 1] == kind[k]:
                found[-1] = (found[-1][0], found[-1][1], int(tokens.end[k]))
            else:
                found.append((int(kind[k]), int(tokens.start[k]), int(tokens.end[k])))
        trimmed = []
        for kind_, start, end in found:
            bare = text[start:end]
            start += len(bare) - len(bare.lstrip(".,;:[]<>\"'!?"))
            end -= len(bare) - len(bare.rstrip(".,;:[]<>\"'!?"))
            trimmed.append((kind_, start, end))
        return trimmed


def learn_field(docs: DataFrame, text_col: str = "text", least: int = 3, agreement: float = 5000.0) -> LabelField:
    """Estimate the potentials from pattern matches in all texts.

    Shapes that no pattern match has, or that occur fewer than ``least`` times,
    are left to the prior, so the driver gets only the forms of personal data.
    ``agreement``: the odds that two similar tokens have the same label, before
    any pair of them is seen.
    """
    counted = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL").mapInArrow(
        _observe, "shape string, label int, other int, n long").groupBy("shape").agg(
        *[F.sum(F.when((F.col("label") == a) & (F.col("other") == b), F.col("n")).otherwise(0)).alias(f"n{a}{b}")
          for a in range(LABELS) for b in range(LABELS)])
    total = sum((F.col(f"n{a}0") for a in range(LABELS)), F.lit(0))
    rows = counted.where(F.col("shape").startswith("\n") | ((total - F.col("n00") > 0) & (total >= least))).collect()
    grids = {row["shape"]: np.array(row[1:], float).reshape(LABELS, LABELS) for row in rows}
    none = np.zeros((LABELS, LABELS))
    return LabelField({name: grid[:, 0] for name, grid in grids.items() if name[0] != "\n"},
                      grids.get("\nchain", none), grids.get("\nskip", none), agreement)


SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"


def find_personal_data(docs: DataFrame, field: LabelField, id_col: str = "doc_id", text_col: str = "text",
                       certainty: float = 0.95) -> DataFrame:
    """Personal data in each whole text.

    Returns one row per input row: the id column, ``spans`` (kind, start and end
    in code points, and whether a pattern matched; by kind, then start) and
    ``masked``, the text with each span replaced by its kind in brackets.  A null
    text has no spans and stays null.  Null and repeated ids are passed on; other
    columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("", *KINDS)
        for batch in batches:
            spans, masked = [], []
            for text in batch.column("text").to_pylist():
                found: list[tuple[int, int, int, bool]] = []
                if text and MARKED.search(text):
                    sure = pattern_spans(text)
                    found = sorted([(*s, True) for s in sure]
                                   + [(*s, False) for s in field.more_spans(text, sure, certainty)])
                spans.append([{"kind": names[k], "start": a, "end": b, "pattern": p} for k, a, b, p in found])
                parts, done = [], 0
                for kind, start, end, _ in sorted(found, key=lambda s: (s[1], -s[2])):
                    if start >= done:
                        parts += [text[done:start], f"[{names[kind].upper()}]"]
                    done = max(done, end)
                masked.append("".join([*parts, text[done:]]) if found else text)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                       ("pattern", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(spans, kind), pa.array(masked, pa.string())], ["id", "spans", "masked"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, spans {SPANS}, masked string").withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents: counts by pattern, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, learn_field(docs))
    sure = F.filter("spans", lambda s: s["pattern"])

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(written(sure), 256).alias("base_sha256"), written("spans").alias("spans"))
