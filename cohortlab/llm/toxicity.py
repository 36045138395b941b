"""Toxicity scores from gradient-boosted trees over dense text features.

Words and word beginnings that mark toxic training texts form a lexicon.  The features
are how densely a text uses it, how near to words for "you" it does so, and the rates
of capitals, of exclamation and question marks, and of disguised spellings.  Isotonic
regression on labelled texts that the trees have not seen turns scores into
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.storage import Scratch
from cohortlab.sources.tables import read_table

# Labelled texts that the lexicon, the trees and the calibration learn from.
MAX_TRAINING_TEXTS = 20_000
START = 4
NEAR = 4
HELD_OUT_FOLDS = 5
THRESHOLD = 0.5

_WORD = re.compile(r"[^\W_]+")
# Only from where a word starts, and without going back, so that long words take no longer than short ones.
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$!*][^\W_]++")
# Digits and signs that stand for letters in disguised words.
_PLAIN = str.maketrans("013457@$!*", "oieastasi ")
# "You" and "your" in English, German, French and Spanish.
_SECOND_PERSON = frozenset("""you your yours yourself du dich dir dein deine ihr euch euer tu toi te ton ta tes vous
    votre vos tú ti tus usted ustedes vosotros""".split())
FEATURES = ["marked_words", "marked_word_density", "marked_starts", "marked_start_density", "near_second_person",
            "second_person_density", "capital_density", "capital_words", "mark_density", "disguised_density",
            "disguised_marked"]


def text_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def text_features(text: str | None, words: frozenset, starts: frozenset) -> list[float]:
    """Values of FEATURES for one text; an empty text has all zeros."""
    text = text or ""
    tokens = text_words(text)
    marked = [i for i, w in enumerate(tokens) if w in words]
    begun = sum(map(starts.__contains__, [w[:START] for w in tokens]))
    persons = sum(map(_SECOND_PERSON.__contains__, tokens))
    near = sum(any(w in _SECOND_PERSON for w in tokens[max(0, i - NEAR):i + NEAR + 1]) for i in marked)
    disguised = _DISGUISED.findall(text)
    plain = sum(w.lower().translate(_PLAIN).replace(" ", "") in words for w in disguised)
    n, chars = max(1, len(tokens)), max(1, len(text))
    capitals = sum(map(str.isupper, text.split())) if not text.islower() else 0
    upper = chars - len(re.sub("[A-Z]", "", text)) if text else 0
    return [float(len(marked)), len(marked) / n, float(begun), begun / n, near / max(1, len(marked)), persons / n,
            upper / chars, capitals / n, (text.count("!") + text.count("?")) / chars, len(disguised) / n, float(plain)]


@dataclass
class ToxicityModel:
    words: frozenset
    starts: frozenset
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def features(self, texts: DataFrame) -> DataFrame:
        """Replace the column text by features."""
        words, starts = self.words, self.starts
        kept = [c for c in texts.columns if c != "text"]

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = [text_features(t.as_py(), words, starts) for t in batch.column("text")]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept),
                                                  pa.array(values, pa.list_(pa.float64()))], names=[*kept, "values"])

        schema = T.StructType([*(texts.schema[c] for c in kept), T.StructField("values", T.ArrayType(T.DoubleType()))])
        return (texts.mapInArrow(measure, schema)
                .withColumn("features", array_to_vector("values")).drop("values"))

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace the column text by score, the probability that a text is toxic."""
        kept = [c for c in texts.columns if c != "text"]
        if self.trees is None:
            return texts.select(*kept, F.lit(self.share).alias("score"))
        raw = _margins(self.trees, self.features(texts))
        return (self.calibration.transform(raw)
                .select(*kept, F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score")))


def _margins(trees: GBTClassificationModel, frame: DataFrame) -> DataFrame:
    return (trees.transform(frame).withColumn("margin", vector_to_array("rawPrediction")[1])
            .drop("rawPrediction", "probability", "prediction", "features"))


def _lexicon(texts: DataFrame) -> tuple[frozenset, frozenset]:
    """Words and word beginnings that at least five texts use, toxic ones ten times as often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                words = set(text_words(text.as_py()))
                uses[toxic].update(words)
                uses[toxic].update({w[:START] + "*" for w in words if len(w) > START})
        for toxic, counts in uses.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array([toxic] * len(counts), pa.int32()),
                 pa.array(counts.values(), pa.int64())], names=["term", "toxic", "n"])

    sizes = {0: 0, 1: 0} | {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    uses = texts.select("text", "toxic").mapInArrow(count, "term string, toxic int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
    often = (F.col("bad") + 0.5) / (sizes[1] + 1) >= 10 * (F.col("good") + 0.5) / (sizes[0] + 1)
    # Bounded by the words of the training texts.
    terms = [r.term for r in uses.filter(often & (F.col("bad") >= 5)).collect()]
    return (frozenset(t for t in terms if not t.endswith("*")), frozenset(t[:-1] for t in terms if t.endswith("*")))


def train(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Learn from labels (doc_id, toxic 0 or 1) of documents (doc_id, text).

    At most max_texts labelled texts are used, chosen by a hash of their doc_id.  Labels
    that are null or contradict each other do not count.  Without both kinds of labels
    every text gets the share of toxic ones as its score (0 without labels).
    """
    known = (labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_other"))
             .filter("toxic = _other").select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    scratch = Scratch(documents.sparkSession, "toxicity")
    texts = scratch.store(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "texts")
    total, toxic = texts.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, total):
        return ToxicityModel(frozenset(), frozenset(), None, None, toxic / max(1, total))
    # One part only calibrates: neither the lexicon nor the trees have seen it, like other texts.
    texts = texts.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)))
    model = ToxicityModel(*_lexicon(texts.filter("part > 0")), None, None, toxic / total)
    measured = scratch.store(model.features(texts), "features")
    weighted = measured.coalesce(4)
    model.trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=7).fit(
        weighted.filter("part > 0"))
    unseen = _margins(model.trees, measured.filter("part = 0")).withColumn("toxic", F.col("toxic").cast("double"))
    if unseen.isEmpty():
        unseen = _margins(model.trees, measured).withColumn("toxic", F.col("toxic").cast("double"))
    model.calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(unseen)
    return model


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row, learned without the held-out labels.

    Null texts count as empty and are scored like others; repeated rows get equal
    scores; other columns are ignored; no rows give no rows.
    """
    model = train(documents, labels.filter(~is_held_out(F.col("doc_id"))))
    return (model.score(documents.select("doc_id", "text"))
            .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on their labels."""
    return score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
