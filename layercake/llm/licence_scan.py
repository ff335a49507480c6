"""Licence statements in documents: a trained paragraph classifier, confirmed by templates.

Each line of a text is a paragraph, and so are a few lines in a row where they hold most of a known notice, as long
notices are often wrapped. Multinomial logistic regression over its one, two and three word
sequences tells licence families from ordinary text. It learns from well-known notices, alone and inside
paragraphs of the corpus at hand, and from paragraphs without a licence. Part of these examples is held out:
a family needs more probability than any wrong answer got there. Below that, or if no template of the
family is largely present, the statement counts as an unknown licence.

Everything runs in DataFrame expressions and Spark's own learner, without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.shared import cut
from layercake.sources.tables import read_table

ORDINARY, UNKNOWN = "none", "unknown"
ORDINARY_PARAGRAPHS = 3_000  # paragraphs of the corpus to learn from, at most
INSIDE_TEXTS = 8  # corpus paragraphs that each notice is put into
CONFIRMED = 0.7  # share of a template's word pairs that a statement must have
LEAST_PROBABILITY = 0.5
LINES = 8  # lines that a wrapped notice may take up to where its family is certain


def statements() -> list[tuple[str, str]]:
    """Family and text of the notices that come with the library."""
    lines = files(__package__).joinpath("licence_statements.txt").read_text(encoding="utf-8").splitlines()
    return [tuple(part.strip() for part in line.split("|", 1)) for line in lines if line and line[0] != "#"]


def words(text: str | Column) -> Column:
    """Words of letters only, in lower case, so that version numbers and punctuation don't matter."""
    return F.filter(F.split(F.lower(text), r"\P{L}+"), lambda w: w != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _texts(some: Iterable[str]) -> Column:
    return F.array(*map(F.lit, sorted(some)))


def sequences(own: str | Column, length: int) -> Column:
    """The sequences of ``length`` neighbouring words of an array, each once."""
    own = F.col(own) if isinstance(own, str) else own
    made = own
    for k in range(2, length + 1):
        made = F.zip_with(made, F.slice(own, k, F.size(own)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(made, lambda words: words.isNotNull()))


@dataclass
class LicenceModel:
    """The classifier, the words and sequences it knows, its families, and the probability a family needs."""

    cues: list[str]
    vocabulary: list[str]
    families: list[str]
    classifier: LogisticRegressionModel
    least: float

    def judge(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` (with ``words``) that hold a cue, with ``family``, the likeliest answer, and ``probability``."""
        found = self.classifier.transform(_features(paragraphs, self.cues, self.vocabulary))
        names = F.array(*map(F.lit, self.families))
        probability = F.array_max(vector_to_array("chances"))
        return found.withColumn("family", F.get(names, F.col("answer").cast("int"))).withColumn("probability", probability)


def _features(paragraphs: DataFrame, cues: list[str], vocabulary: list[str]) -> DataFrame:
    """Paragraphs that hold a cue, with the known sequences of each. The others would have no features at all."""
    terms = F.concat(F.array_distinct("words"), sequences("words", 2), sequences("words", 3))
    some = paragraphs.where(F.arrays_overlap("words", F.array(*map(F.lit, cues)))).withColumn("terms", terms)
    return CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True).transform(some)


def train(docs: DataFrame, text: str = "text") -> LicenceModel:
    """Learn from the notices and from a bounded sample of the corpus's own paragraphs, chosen by a hash.

    Words of the notices that more than one in a hundred of all different paragraphs has are no cues. Sequences
    without a cue are not used, so a paragraph without one is ordinary for certain. ``docs`` is read three times.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(k, *s) for k, s in enumerate(statements())], "id int, family string, text string")
    notices = notices.withColumn("words", words("text"))
    licences = notices.where(F.col("family") != ORDINARY)
    terms = F.concat(F.col("words"), sequences("words", 2), sequences("words", 3))
    known = sorted({r[0] for r in licences.select(F.explode(terms)).distinct().collect()})

    paragraphs = docs.select(F.explode(F.split(F.col(f"`{text}`").cast("string"), "\n")).alias("text")).where("length(text) > 20")
    paragraphs = paragraphs.withColumn("mark", F.xxhash64("text"))
    marks = paragraphs.select("mark").distinct().orderBy("mark").limit(ORDINARY_PARAGRAPHS)
    sample = paragraphs.join(F.broadcast(marks), "mark").groupBy("mark").agg(F.min("text").alias("text")).withColumn("words", words("text"))
    triples = F.array(*[F.lit(t) for t in known if t.count(" ") == 2])
    plain = sample.where(_once(words("text"), lambda own: ~F.arrays_overlap(sequences(own, 3), triples)))
    ordinary = cut(plain.select("text", "words", (F.row_number().over(Window.orderBy("text")) - 1).alias("at")))
    size = ordinary.count()
    single = F.array(*[F.lit(t) for t in known if " " not in t], F.lit(""))  # the empty word counts all paragraphs

    def known_words(own: Column) -> Column:
        found = F.array_intersect(F.concat(own, F.array(F.lit(""))), single)
        return F.when(~F.arrays_overlap(sequences(own, 3), triples), found)

    # An explode that isn't outer gets a filter from Spark that works out the whole array again.
    met = paragraphs.select("mark", F.explode_outer(_once(words("text"), known_words)).alias("word")).where("word is not null")
    seen = {r["word"]: r["n"] for r in met.groupBy("word").agg(F.approx_count_distinct("mark").alias("n")).collect()}
    common = {word for word, n in seen.items() if n > max(2, seen[""] // 100)}
    cues = sorted({w for term in known for w in term.split()} - common)
    vocabulary = [term for term in known if not common.issuperset(term.split())]

    inside = licences.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(INSIDE_TEXTS))))
    inside = inside.withColumn("at", F.pmod(F.xxhash64("id", "k"), F.lit(max(size, 1))))
    inside = inside.join(ordinary.select("at", F.col("words").alias("around")), "at").select("family", F.concat("around", "words").alias("words"))
    examples = notices.select("family", "words").unionByName(inside).unionByName(ordinary.select(F.lit(ORDINARY).alias("family"), "words"))
    families = sorted({family for family, _ in statements()})
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    examples = cut(_features(examples.withColumn("label", label), cues, vocabulary).select("words", "label", "features"))
    examples = examples.coalesce(2)  # a bounded sample, passed over at each step of the fit
    held_out = F.pmod(F.xxhash64("words"), F.lit(5)) == 0
    learner = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=80,
                                 probabilityCol="chances", predictionCol="answer", rawPredictionCol="margins")
    answers = learner.fit(examples.where(~held_out)).transform(examples.where(held_out))
    wrong = answers.where((F.col("answer") != F.col("label")) & (F.col("answer") != families.index(ORDINARY)))
    least = wrong.agg(F.max(F.array_max(vector_to_array("chances")))).first()[0]
    return LicenceModel(cues, vocabulary, families, learner.fit(examples), min(0.9, max(LEAST_PROBABILITY, least or 0.0)))


def find_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per statement of a licence.

    Columns: the key, ``paragraph`` (its first line, from 0), ``licence`` (a family, or ``unknown``),
    ``probability``, ``similarity`` (share of the closest template's word pairs) and ``statement``, its lines.
    Lines count together if only that makes their family certain. Null and empty texts state nothing.
    Repeated rows give repeated rows. Other columns are not carried.
    """
    spark = docs.sparkSession
    pairs = spark.createDataFrame(statements(), "family string, text string").withColumn("words", words("text"))
    templates = pairs.where(F.col("family") != ORDINARY).groupBy("family").agg(F.collect_list(sequences("words", 2)).alias("templates"))
    split = docs.select(F.col(f"`{key}`").alias("key"), F.monotonically_increasing_id().alias("row"),
                        F.split(F.col(f"`{text}`").cast("string"), "\n").alias("lines"))
    # The template pairs of a line, with the pair across its end, are found once. Lines are put together only where
    # they hold enough pairs of some template between them, as no other stretch can confirm a family.
    notices = [own for r in templates.collect() for own in r["templates"] if own]
    every, each = _texts({pair for own in notices for pair in own}), F.array(*map(_texts, notices))

    def known_pairs(line: Column, at: Column) -> Column:
        following = F.regexp_extract(F.coalesce(F.get("lines", at + 1), F.lit("")), r"\p{L}+", 0)
        return F.array_intersect(_once(words(F.concat(line, F.lit(" "), following)), lambda own: sequences(own, 2)), every)

    def hold_notice(own: Column) -> Column:
        return F.exists(each, lambda notice: F.size(F.array_intersect(notice, own)) >= CONFIRMED * F.size(notice))

    def with_next(known: Column) -> Column:
        def one(line: Column, at: Column) -> Column:
            holds = _once(F.flatten(F.slice(known, at + 1, LINES)), lambda own: (F.size(own) > 0) & hold_notice(own))
            following = F.when(holds, F.slice("lines", at + 2, LINES - 1)).otherwise(F.array().cast("array<string>"))
            return F.struct(line.alias("text"), following.alias("next"))

        return F.transform("lines", one)

    near = _once(F.transform("lines", known_pairs), with_next)
    lines = split.select("key", "row", F.posexplode_outer(near).alias("paragraph", "near")).select("key", "row", "paragraph", "near.*")
    some = lines.withColumn("words", words("text")).where(F.arrays_overlap("words", F.array(*map(F.lit, model.cues))))
    gap = F.array_position(F.transform("next", lambda line: line.rlike(r"\p{L}")), False)  # a line without words ends a notice
    most = F.when(gap > 0, gap).otherwise(F.size("next") + 1).cast("int")
    spans = some.withColumn("width", F.explode(F.sequence(F.lit(1), most)))
    spans = spans.withColumn("text", F.array_join(F.concat(F.array("text"), F.slice("next", F.lit(1), F.col("width") - 1)), "\n"))
    judged = model.judge(spans.drop("next").withColumn("words", words("text"))).where(F.col("family") != ORDINARY)
    own = sequences("words", 2)
    similarity = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, own)) / F.size(t)))
    found = judged.join(F.broadcast(templates), "family").withColumn("similarity", similarity)  # a row per family
    sure = (F.col("probability") >= model.least) & (F.col("similarity") >= CONFIRMED)
    answer = F.struct(F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("licence"), "probability", "similarity", F.col("text").alias("statement"))
    starts = found.select("key", "row", "paragraph", "width", sure.alias("sure"), answer.alias("answer")).groupBy("row", "paragraph").agg(
        F.first("key").alias("key"), F.max(F.when(F.col("width") == 1, F.col("answer"))).alias("alone"),
        F.min(F.when(F.col("sure"), F.struct("width", "answer"))).alias("shortest"),
    )
    order = Window.partitionBy("row").orderBy("paragraph")
    end = F.col("paragraph") + F.col("shortest.width") - 1
    later = F.min("end").over(order.rangeBetween(1, LINES - 1))  # a notice that begins later and ends no later is the real one
    chosen = starts.withColumn("end", end).withColumn("later", later)
    chosen = chosen.withColumn("end", F.when(F.col("later").isNull() | (F.col("later") > F.col("end")), F.col("end")))
    before = F.max("end").over(order.rangeBetween(1 - LINES, -1))
    part = F.coalesce(F.col("before") >= F.col("paragraph"), F.lit(False))  # of a notice that began before
    answer = F.when(F.col("end").isNotNull(), F.col("shortest.answer")).when(~part, F.col("alone"))
    chosen = chosen.withColumn("before", before).withColumn("answer", answer).where("answer is not null")
    return chosen.select(F.col("key").alias(key), F.col("paragraph").cast("long"), "answer.*")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence statement in the documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_licences(docs, train(docs))
