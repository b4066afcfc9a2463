"""Languages of a text as a mixture, estimated by expectation maximisation.

Each language is a distribution over hashed character trigrams, learned from
labelled texts.  A text's trigrams are draws from a mixture of languages.
Expectation maximisation finds the shares.  Among the languages with a notable
share, the set with the best penalised likelihood is kept: another language must
raise the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.common import read_table

BITS = 15           # trigrams are hashed to 2**BITS buckets
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Buckets of the lower-cased text's character trigrams, with a space at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            if lang not in sums:
                sums[lang] = np.zeros(1 << BITS, np.int64)
            sums[lang] += np.bincount(trigrams(text.as_py()), minlength=1 << BITS)
    for lang, total in sums.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used.astype(np.int32)),
                                          pa.array(total[used])], ["lang", "bucket", "n"])


class LanguageModel:
    """Trigram distributions of the learned languages."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        flat = 1 / (1 << BITS)
        self.chance = 0.98 * counts / np.maximum(counts.sum(axis=0), 1) + 0.02 * flat   # bucket x language

    def mixture(self, text: str, penalty: float, turns: int = 12) -> tuple[list[int], np.ndarray]:
        """The selected languages, and their shares in the text."""
        buckets, times = trigrams(text), None
        if len(buckets) > 20_000:
            buckets, times = np.unique(buckets, return_counts=True)
        chance = self.chance[buckets]
        total = len(buckets) if times is None else times.sum()

        def fit(columns: np.ndarray) -> tuple[np.ndarray, float]:
            shares = np.full(columns.shape[1], 1 / columns.shape[1])
            if len(shares) > 1:
                for _ in range(turns):
                    weight = 1 / (columns @ shares) if times is None else times / (columns @ shares)
                    shares = shares * (weight @ columns) / total
            logs = np.log(columns @ shares)
            return shares, float(logs.sum() if times is None else logs @ times)

        everything, _ = fit(chance)
        order = [k for k in np.argsort(-everything, kind="stable") if everything[k] >= 0.02]
        best, shares = order[:1], np.ones(1)
        if len(order) > 1:
            score = fit(chance[:, best])[1] - penalty * np.log(total)
            for size in range(2, len(order) + 1):
                more, likelihood = fit(chance[:, order[:size]])
                if likelihood - size * penalty * np.log(total) <= score:
                    break
                best, shares, score = order[:size], more, likelihood - size * penalty * np.log(total)
        return best, shares


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of all labelled texts; the driver gets one count per language and bucket."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counted = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((1 << BITS, len(languages)))
    counts[counted["bucket"], np.searchsorted(languages, counted["lang"]) if languages else []] = counted["n"]
    return LanguageModel(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = 3.0) -> DataFrame:
    """The language mixture of each text.

    Returns one row per input row: the id column, ``lang_pred`` (the language with
    the largest share), ``score`` (that share) and ``mixture`` (selected languages
    with their shares).  A text that is null or has no letter is ``und`` with
    score 0, and so is every text if no language was learned.  Null and repeated
    ids are passed on; other columns are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, mixtures = [], [], []
            for value in batch.column("text"):
                text = value.as_py()
                if text is None or not model.languages or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    mixtures.append([])
                    continue
                found, shares = model.mixture(text, penalty)
                top = int(np.argmax(shares))
                names.append(model.languages[found[top]])
                scores.append(min(1.0, float(shares[top])))
                mixtures.append([{"lang": model.languages[k], "share": float(s)} for k, s in zip(found, shares)])
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(mixtures, kind)], ["id", "lang_pred", "score", "mixture"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double, "
                                     "mixture array<struct<lang:string,share:double>>").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of the documents, chosen by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from three quarters of the labelled documents; predict all of them."""
    docs = read_table(spark, folder, "documents")
    return identify_languages(docs, learn_languages(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "mixture")
