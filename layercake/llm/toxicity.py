"""Toxicity scores from gradient-boosted trees over a few dense features, with calibrated probabilities.

The features are densities: words of a written insult list, and word stems that toxic training texts have
far more often than others, which covers languages and coinages no list knows; how near such words stand to
a second person; capitals, exclamation marks, symbols, and words with disguised letters.

Labelled rows are divided by a hash of their id: some teach the stems, others the trees, others the
calibration, so that none judges what it was made from. A last part teaches nothing and serves for tests.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.shared import cut, free_name
from layercake.sources.tables import read_table

TRAINING_ROWS = 30_000  # labelled rows that are learned from, about
PARTS = 5
HELD_OUT = 0
STEMS_FROM, TREES_FROM, CALIBRATION_FROM = (1, 2), (3,), (4,)
STEM_LENGTHS = range(3, 11)
NEAR = 5  # words between an insult and the person it is aimed at

#: Insults in English, German, French and Spanish.
INSULTS = (
    "arse asshole bastard bitch clown creep cretin degenerate disgusting dumb dumbass fool freak garbage idiot "
    "idiotic imbecile jerk loser lunatic moron moronic parasite pathetic pig psycho scum scumbag stupid sucker "
    "trash ugly vermin weirdo worthless "
    "abschaum arschloch blöd dumm dummkopf idioten schwachkopf trottel versager widerlich wertlos "
    "abruti connard crétin débile idiote imbécile minable ordure raté salaud stupide "
    "asqueroso basura cabrón escoria estúpido idiota inútil patético perdedor tonto"
).split()
#: Second-person words of the same languages.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros"
).split()
#: Letters that digits and signs stand for in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
DISGUISED = re.compile(rb"[A-Za-z0-9@$]*[A-Za-z][*@$!0-9._-]+[A-Za-z][A-Za-z0-9@$]*")
PLAIN = str.maketrans({**DISGUISES, **dict.fromkeys("*._-", "")})

SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SPACED = bytes.maketrans(SIGNS, b" " * len(SIGNS))
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
FEATURES = (
    "insults", "insult_density", "stem_weight", "stem_density", "heaviest_stem", "second_person", "aimed",
    "capitals", "exclamations", "symbols", "disguised", "disguised_insults", "log_words",
)
MEMO_LIMIT = 400_000


@dataclass
class Lexicon:
    """Weights of word stems, looked up once per word."""

    stems: dict[str, float]
    _known: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"stems": self.stems, "_known": {}}

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """For each word its stem's weight, or minus one for a second-person word; insults add 1000."""
        known = self._known
        if len(known) > MEMO_LIMIT:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.weigh(word.decode("utf-8", "replace"))
        return np.fromiter(map(known.__getitem__, words), np.float64, len(words))

    def weigh(self, word: str) -> float:
        if word in SECOND_PERSON:
            return -1.0
        insult = word in INSULTS or word.removesuffix("s") in INSULTS
        return 1000.0 * insult + max((self.stems.get(word[:k], 0.0) for k in STEM_LENGTHS if k <= len(word)), default=0.0)

    def features(self, text: str | None) -> list[float]:
        """The numbers named in FEATURES for a whole text; all zero without words."""
        raw = (text or "").encode("utf-8", "surrogatepass")
        words = (text or "").lower().encode("utf-8", "surrogatepass").translate(SPACED).split()
        if not words:
            return [0.0] * len(FEATURES)
        n = len(words)
        found = self.look_up(words)
        insults, persons = found >= 1000, np.flatnonzero(found < 0)
        weights = np.where(insults, found - 1000, np.maximum(found, 0))
        hits = np.flatnonzero(insults | (weights > 0))
        aimed = 0
        if len(hits) and len(persons):
            after = np.searchsorted(persons, hits)
            left = np.abs(hits - persons[np.maximum(after - 1, 0)])
            aimed = int((np.minimum(left, np.abs(persons[np.minimum(after, len(persons) - 1)] - hits)) <= NEAR).sum())
        disguised = DISGUISED.findall(raw)
        plain = [word.decode().lower().translate(PLAIN) for word in disguised]
        upper, lower = (len(raw) - len(raw.translate(None, letters)) for letters in (UPPER, LOWER))
        return [
            float(insults.sum()), insults.sum() / n, float(weights.sum()), (weights > 0).sum() / n, float(weights.max()),
            len(persons) / n, aimed / n, upper / max(1, upper + lower), raw.count(b"!") / n,
            (len(raw) - len(raw.translate(None, b"#*$%&@"))) / n, len(disguised) / n,
            float(sum(self.weigh(word) > 0 for word in plain)), math.log(n),
        ]


def part_of(key: str) -> Column:
    """The part, of five, that a row falls in by its id."""
    return F.pmod(F.crc32(F.col(f"`{key}`").cast("string").cast("binary")), F.lit(PARTS))


def learn_stems(labelled: DataFrame, least_share: float = 0.6, least_texts: int = 4) -> dict[str, float]:
    """Stems that occur in toxic texts nearly alone, with the logarithm of how much more often they do.

    ``labelled`` has ``text`` and ``toxic``. A stem needs ``least_texts`` occurrences, and a hundredth of
    the number of toxic texts, so the number of stems follows the variety of toxic words, not the sample.
    """
    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    words = labelled.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    stems = F.array_distinct(F.transform(F.array(*map(F.lit, STEM_LENGTHS)), lambda k: F.substring("word", F.lit(1), k)))
    found = (
        counts.where(F.length("word") >= min(STEM_LENGTHS))
        .select(F.explode(stems).alias("stem"), "bad", "all")
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("all").alias("all"))
        .where((F.col("bad") >= max(least_texts, toxic / 100)) & (F.col("bad") >= least_share * F.col("all")))
    )
    return {r["stem"]: math.log((r["bad"] + 0.5) / toxic * clean / (r["all"] - r["bad"] + 0.5)) for r in found.collect()}


@dataclass
class ToxicityModel:
    """Word stems, trees over the features, and the calibration; without the last two, a constant score."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0


def with_features(docs: DataFrame, lexicon: Lexicon, text: str, into: str) -> DataFrame:
    """``docs`` with the features of each whole text as a vector."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    measured.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    column = F.arrow_udf(measured, "array<double>").asNondeterministic()(F.col(f"`{text}`").cast("string"))
    return docs.withColumn(into, array_to_vector(column))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from about ``rows`` labelled documents, chosen by a hash, none of them held out.

    Rows with a null key or label are left out. If only one label is there to learn from, every score
    is that label's share.
    """
    usable = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("toxic"), part_of(key).alias("part"))
    usable = usable.where(F.col("key").isNotNull() & F.col("toxic").isin(0, 1) & (F.col("part") != HELD_OUT))
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    labelled = cut(texts.join(F.broadcast(chosen), "key"))  # the sample is bounded
    lexicon = Lexicon(learn_stems(labelled.where(F.col("part").isin(*STEMS_FROM))))
    measured = cut(with_features(labelled, lexicon, "text", "features").select("features", F.col("toxic").cast("double").alias("label"), "part"))
    counts = {(r[0], r[1]): r[2] for r in measured.groupBy("part", "label").count().collect()}
    if any(not counts.get((part, y)) for part in TREES_FROM + CALIBRATION_FROM for y in (0.0, 1.0)):
        toxic, total = (sum(n for (_, y), n in counts.items() if y >= least) for least in (1.0, 0.0))
        return ToxicityModel(lexicon, constant=toxic / total if total else 0.0)
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(measured.where(F.col("part").isin(*TREES_FROM)))
    margins = trees.transform(measured.where(F.col("part").isin(*CALIBRATION_FROM))).select("label", _margin("probability").alias("margin"))
    return ToxicityModel(lexicon, trees, IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margins))


def _margin(probability: str) -> Column:
    return vector_to_array(F.col(probability))[1]


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is toxic, in ``into`` (replaced if there).

    Null and empty texts are scored as texts without words. All rows and other columns stay.
    """
    if model.trees is None:
        return docs.withColumn(into, F.lit(model.constant))
    names = {name: free_name(docs, name) for name in ("features", "raw", "probability", "margin", "calibrated", "prediction")}
    trees = model.trees.copy().setFeaturesCol(names["features"]).setRawPredictionCol(names["raw"])
    trees = trees.setProbabilityCol(names["probability"]).setPredictionCol(names["prediction"])
    calibration = model.calibration.copy().setFeaturesCol(names["margin"]).setPredictionCol(names["calibrated"])
    rows = trees.transform(with_features(docs, model.lexicon, text, names["features"]))
    rows = calibration.transform(rows.withColumn(names["margin"], _margin(names["probability"])))
    return rows.withColumn(into, F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col(names["calibrated"])))).drop(*names.values())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, root, "labels"))
    return score(docs, model).select(
        "doc_id", (part_of("doc_id") == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
