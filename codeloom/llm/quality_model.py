"""Text quality by a factorisation machine over hashed words, text statistics and metadata.

Every document becomes a sparse vector of three kinds of features: its distinct words, hashed and scaled to length
one, and one place for the level of each statistic and of each metadata column. A factorisation machine gives each
feature a weight and a short vector of factors. The product of two factor vectors is the weight of the pair, so that a
statistic can matter more beside some words than beside others. The sum over all pairs equals half the difference
between the square of the summed factors and the sum of their squares, which takes linear time to score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.workspace import cut_lineage

WORDS, LEVELS = 1 << 10, 1 << 9


def text_levels(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a non-null text and its words as small whole numbers; shares are finest near zero."""
    lines = F.split(text, "\n")

    def share(part: Column, whole: Column) -> Column:
        return F.floor(16 * F.sqrt(part / F.greatest(whole, F.lit(1))))

    return {
        "capitals": share(F.regexp_count(text, F.lit("[A-Z]")), F.length(text)),
        "digits": share(F.regexp_count(text, F.lit("[0-9]")), F.length(text)),
        "signs": share(F.regexp_count(text, F.lit(r"[!-+/:-@\[-`{-~]")), F.length(text)),
        "stops": share(F.regexp_count(text, F.lit("[.,]")), F.size(words)),
        "repeated words": share(F.size(words) - F.size(F.array_distinct(words)), F.size(words)),
        "repeated lines": share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)),
        "word length": F.floor(F.length(text) / F.greatest(F.size(words), F.lit(1))),
        "words": F.floor(F.log2(F.size(words) + 1)),
    }


def text_features(docs: DataFrame, metadata: Sequence[str], *others: str) -> DataFrame:
    """``features`` of every row of ``docs``, with the columns ``others``. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    known = {f"meta {c}": F.floor(F.log2(F.greatest(F.col(c), F.lit(0)) + 1)) for c in metadata}

    def described(words: Column) -> Column:
        levels = text_levels(text, words) | known
        named = [F.concat(F.lit(f"{name}="), F.coalesce(level.cast("string"), F.lit("none"))) for name, level in levels.items()]
        return F.struct(F.transform(F.array_distinct(words), F.lower).alias("words"), F.array(*named).alias("levels"))

    # As an element of an array, the words are split once for all features.
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = docs.select(*others, F.inline(F.transform(F.array(words), described)))
    vectors = PipelineModel([
        HashingTF(numFeatures=WORDS, binary=True, inputCol="words", outputCol="held"),
        Normalizer(inputCol="held", outputCol="unit"),
        HashingTF(numFeatures=LEVELS, binary=True, inputCol="levels", outputCol="level"),
        VectorAssembler(inputCols=["level", "unit"], outputCol="features"),
    ])
    return vectors.transform(rows).select(*others, "features")


def score_quality(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, metadata: Sequence[str] = (), max_examples: int = 4000, factors: int = 4
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability that its text is a good one.

    ``labels`` has ``doc_id, quality``; ``usable`` restricts which doc_ids may serve as examples. At most
    ``max_examples`` documents do, those with the smallest seeded hash of their id. ``metadata`` names numeric columns
    of ``docs`` to learn from; nulls are a level of their own. Null and empty texts are scored by their statistics.
    Without examples of both kinds, every score is the share of good ones, or 0.5 if there are none.
    """
    known = labels.filter("doc_id is not null and quality is not null").filter(F.lit(True) if usable is None else usable)
    sample = known.groupBy("doc_id").agg((F.max("quality") == 1).cast("double").alias("label")).orderBy(F.xxhash64("doc_id", F.lit("example")), "doc_id").limit(max_examples)
    chosen = docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"])
    examples = cut_lineage(text_features(chosen, metadata, "label"))
    share = examples.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return docs.select("doc_id", F.lit(0.5 if share is None else share).alias("score"))
    learner = FMClassifier(factorSize=factors, maxIter=60, stepSize=0.1, initStd=0.05, seed=1, tol=1e-5, labelCol="label")
    model = learner.fit(examples.coalesce(4))  # a bounded sample
    scored = model.transform(text_features(docs, metadata, "doc_id"))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
