"""Train a classifier on reviewed notes to predict whether a sentence says a home is participating, is not, or neither.

Staff label each note as a whole by its last status claim, but notes also contain call logs and remarks. Training
therefore has two stages. An initial model is fitted on the sentences whose label is unambiguous. It identifies the
sentence that makes the claim in each remaining note, and the final model is also fitted on these pseudo-labels.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakledger.functions.columns import looked_up
from peakledger.functions.text import trimmed
from peakledger.operators import notes
from peakledger.operators.signups import ACTIVE, INACTIVE
from peakledger.sources.scratch import materialize, working_space

# Labels assigned by staff, ordered by class index.
CLAIM_LABELS = ("none", "in", "out")
NUM_FEATURES = 1 << 16
REGULARIZATION = 1e-3
MAX_ITERATIONS = 30


def _featurize_sentences(rows: DataFrame) -> DataFrame:
    """Explode ``notes`` into one row per ``sentence``, with its ``position`` and hashed ``features``.

    Word bigrams capture a sentence's subject and negation. Character n-grams are robust to typos and inflection.
    The rule-based prediction is an additional feature, which generalizes to phrasings absent from the labelled notes.
    """
    words = F.col("words")
    terms = F.concat(
        F.regexp_extract_all(words, F.lit(r"(\S+)")),
        F.regexp_extract_all(words, F.lit(r"(?=( \S+ \S+ ))")),
        F.regexp_extract_all(words, F.lit(r"(?=(.\S\S.))")),
        F.array(
            F.concat_ws(
                "=",
                F.lit("rules"),
                notes.phrase_claim(F.col("sentence"))["implied_status"],
            )
        ),
    )
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), F.lower("sentence"), F.lit(" ")), r"[^\p{L}\p{N}']+", " "
    )
    sentences = (
        rows.select(
            "*",
            F.posexplode(F.split("notes", notes.SENTENCE_BOUNDARY_PATTERN)).alias(
                "position", "sentence"
            ),
        )
        .drop("notes")
        .withColumn("words", normalized)
        .filter(words != " ")
        .withColumn("terms", terms)
    )
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(sentences).drop("words", "terms")


def _fit_classifier(examples: DataFrame) -> LogisticRegressionModel:
    params = dict(
        family="multinomial",
        regParam=REGULARIZATION,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    return LogisticRegression(**params).fit(examples.select("label", "features"))


@dataclass(frozen=True)
class NoteModel:
    """A sentence-level classifier that predicts one of ``CLAIM_LABELS``."""

    classifier: LogisticRegressionModel

    @classmethod
    def learn(cls, reviews: DataFrame) -> "NoteModel | None":
        """Fit on all reviews with a known ``claim``. Return ``None`` if any class has no unambiguous example."""
        label = looked_up(
            "claim", {claim: index for index, claim in enumerate(CLAIM_LABELS)}
        ).alias("label")
        note_window = Window.partitionBy("review_id")
        is_unambiguous = (F.col("label") == 0) | (F.count("*").over(note_window) == 1)
        with working_space(reviews.sparkSession):
            labelled = _featurize_sentences(
                reviews.select("review_id", "notes", label).filter(F.isnotnull("label"))
            )
            sentences = materialize(
                labelled.withColumn("is_certain", is_unambiguous), "reviewed-sentences"
            )
            unambiguous = sentences.filter(F.col("is_certain"))
            if unambiguous.select("label").distinct().count() < len(CLAIM_LABELS):
                return None

            # The label reflects the last claim, so later sentences make none. Earlier ones might, and are excluded.
            score = F.struct(
                vector_to_array(F.col("probability"))[F.col("label")], "position"
            )
            scored = (
                _fit_classifier(unambiguous)
                .transform(sentences)
                .withColumn("claiming", F.max(score).over(note_window)["position"])
            )
            position = F.col("position")
            claim_position = F.col("claiming")
            examples = scored.filter(F.col("is_certain") | (position >= claim_position))
            return cls(
                _fit_classifier(
                    examples.withColumn(
                        "label",
                        F.when(position == claim_position, F.col("label")).otherwise(0),
                    )
                )
            )

    def judge(self, rows: DataFrame) -> DataFrame:
        """Classify ``notes`` and return the rows with a status claim, in the schema of :func:`notes.judge_by_phrases`.

        An ``out`` prediction maps to inactive, whether the home left the program or its thermostat failed.
        """
        implied_status = F.when(
            F.col("prediction") == CLAIM_LABELS.index("in"), ACTIVE
        ).otherwise(INACTIVE)
        claim = F.struct(
            implied_status.alias("implied_status"),
            trimmed("sentence").alias("evidence"),
        )
        return (
            self.classifier.transform(_featurize_sentences(rows))
            .filter(F.col("prediction") != CLAIM_LABELS.index("none"))
            .groupBy(*rows.drop("notes").columns)
            .agg(
                F.max_by(claim, "position").alias("last"),
                F.count("*").cast("int").alias("status_statements"),
                (F.min("prediction") != F.max("prediction")).alias("notes_disagree"),
            )
        )


def evaluate_claim_classifier(
    reviews: DataFrame, classifier: notes.NoteClassifier
) -> DataFrame:
    """Return the labelled count, predicted count, precision and recall for each claim class."""
    labelled = reviews.filter(F.col("claim").isin(*CLAIM_LABELS))
    implied_status = F.col("last.implied_status")
    predicted = (
        F.when(implied_status == ACTIVE, "in")
        .when(implied_status.isNotNull(), "out")
        .otherwise("none")
    )
    classified = labelled.join(
        classifier(labelled.select("review_id", "notes")), "review_id", "left"
    )
    label_pairs = classified.select(
        "claim", predicted, F.col("claim") == predicted
    ).toDF("labelled", "found", "hit")
    labelled_count, predicted_count = (
        F.count_if(F.col("side") == side) for side in ("labelled", "found")
    )
    true_positives = F.count_if(F.col("hit") & (F.col("side") == "found"))
    return (
        label_pairs.unpivot("hit", ["labelled", "found"], "side", "claim")
        .groupBy("claim")
        .agg(
            labelled_count.alias("labelled"),
            predicted_count.alias("found"),
            F.try_divide(true_positives, predicted_count).alias("precision"),
            F.try_divide(true_positives, labelled_count).alias("recall"),
        )
    )
