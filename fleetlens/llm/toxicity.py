"""Score documents for toxicity by weak supervision.

Lexicons and patterns vote on every training document. A label model weighs the votes into a probability, and a
linear classifier over votes and terms learns from these probabilities, so that it also picks up words that no voter
knows. Hand labels are optional: they yield a further lexicon, in any language, and anchor the label model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lit,
    log,
    pmod,
    posexplode,
    struct,
    to_json,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetlens.llm.batches import (
    count_unique,
    to_list_array,
    lengths_to_offsets,
    iter_batch_slices,
    iter_text_slices,
)
from fleetlens.llm.corpus import select_id_and_text, sum_weights_by_term
from fleetlens.llm.label_model import LabelModel, fit_label_model, build_vote_matrix
from fleetlens.llm.shingle_sets import hash_shingles
from fleetlens.llm.term_sets import TermSet, build_term_set
from fleetlens.llm.voters import (
    DEFAULT_LABELING_FUNCTIONS,
    LabelingFunction,
    apply_labeling_functions,
)
from fleetlens.llm.words import extract_terms
from fleetlens.sources.scratch import materialize

# Bounds the table of vote patterns that the label model is fitted to.
MAX_LABELING_FUNCTIONS = 20
# The mined lexicon gives a voter for each of these numbers of its terms, as one alone may be innocent.
MINED_MIN_TERM_COUNTS = (1, 2, 3)
# A term is mined if this share of its labelled documents is toxic, and chance would give few terms such evidence.
MINED_PRECISION, MINED_BY_CHANCE = 0.75, 5
# The classifier sees the terms that lean towards toxic documents by at least this many nats.
MIN_FEATURE_EVIDENCE = 3.5
# Every such term is a feature. Beyond this many, terms share their weights.
MAX_TERM_FEATURES = 1 << 18
# The elastic-net penalty on the classifier's weights, against the summed loss.
PENALTY, L1_SHARE = 0.2, 0.1
EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier has one of its ``weights`` for each voter, and then those for the ``terms``."""

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    terms: TermSet
    weights: np.ndarray
    intercept: float


def _find_toxic_terms(totals: DataFrame) -> DataFrame:
    """The terms whose ``docs`` are ``toxic`` more often than those of all terms, with the ``evidence`` in nats.

    Long documents hold more terms, so the base rate is taken over pairs of term and document, not over documents.
    """
    base_rate = totals.agg(try_divide(F.sum("toxic"), F.sum("docs"))).first()[0]
    if not base_rate or base_rate >= 1:
        return totals.withColumn("evidence", lit(0.0)).limit(0)

    def surprise(observed: Column, rate: float) -> Column:
        return coalesce(observed * log(observed / (col("docs") * rate)), lit(0.0))

    evidence = surprise(col("toxic"), base_rate) + surprise(
        col("docs") - col("toxic"), 1 - base_rate
    )
    return totals.where(col("toxic") > base_rate * col("docs")).withColumn(
        "evidence", F.round(evidence, 6)
    )


def _drop_near_duplicates(labelled: DataFrame) -> DataFrame:
    """One of the texts that share their lowest shingle hash, so that the rare words of near copies are not mined."""

    @arrow_udf("BIGINT")
    def family(texts: pa.Array) -> pa.Array:
        sets = (
            hashes
            for part in iter_text_slices(texts)
            for hashes in hash_shingles(part, shingle_words=5)
        )
        return pa.array(
            (int(hashes[0] >> 1) if len(hashes) else None for hashes in sets),
            pa.int64(),
        )

    return (
        labelled.withColumn("family", family("text"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
    )


def mine_labeling_functions(
    labelled: DataFrame, voters: Sequence[LabelingFunction]
) -> list[LabelingFunction]:
    """Voters for new terms that mark the texts whose ``label`` is 1, beyond what chance gives among so many terms."""
    totals = materialize(
        sum_weights_by_term(
            _drop_near_duplicates(labelled), docs=lit(1), toxic=col("label")
        )
    )
    chance = np.log(totals.where("docs >= 3").count() / MINED_BY_CHANCE + 1)
    marks = _find_toxic_terms(totals).where(
        f"docs >= 3 AND toxic >= {MINED_PRECISION} * docs AND evidence > {chance}"
    )
    known = {
        term
        for voter in voters
        if not isinstance(voter.terms, TermSet)
        for term in voter.terms
    }
    terms = build_term_set(marks.where(~col("term").isin(sorted(known))))
    return [
        LabelingFunction(f"mined_{quorum}", 0.9, terms, min_terms=quorum)
        for quorum in MINED_MIN_TERM_COUNTS
        if quorum <= len(terms)
    ]


def _compute_vote_batches(
    batches: Iterator[pa.RecordBatch], voters: Sequence[LabelingFunction]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        votes = apply_labeling_functions(
            batch["text"], extract_terms(batch["text"]), voters
        )
        yield pa.record_batch({"votes": votes, "label": batch["label"]})


def _fit_label_model(rows: DataFrame, voters: Sequence[LabelingFunction]) -> LabelModel:
    voted = rows.select("text", "label").mapInArrow(
        partial(_compute_vote_batches, voters=voters), "votes BIGINT, label DOUBLE"
    )
    table = (
        voted.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    return fit_label_model(
        *(column.to_numpy() for column in table.columns),
        [voter.belief for voter in voters],
    )


def _compute_posteriors(
    batch: pa.RecordBatch, votes: np.ndarray, label_model: LabelModel
) -> np.ndarray:
    """A known label is its own posterior. Rounding to binary fractions makes sums the same in any order."""
    labels = batch["label"].to_numpy(zero_copy_only=False)
    return np.where(
        np.isnan(labels), np.round(label_model.posterior(votes) * 2**16) / 2**16, labels
    )


def _compute_term_stats(
    batches: Iterator[pa.RecordBatch],
    voters: Sequence[LabelingFunction],
    label_model: LabelModel,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        terms = extract_terms(batch["text"]).distinct()
        chances = _compute_posteriors(
            batch, apply_labeling_functions(batch["text"], terms, voters), label_model
        )
        yield pa.record_batch(
            {
                "term": terms.vocabulary,
                "docs": terms.per_word(),
                "toxic": terms.per_word(chances),
            }
        )


def _features(
    texts: pa.Array, voters: Sequence[LabelingFunction], known: TermSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The votes on each text, and the row and number of every feature that is present, sorted."""
    terms = extract_terms(texts)
    votes, (rows, numbers) = apply_labeling_functions(
        texts, terms, voters
    ), known.members_of(terms)
    voted_rows, voted = np.nonzero(build_vote_matrix(votes, len(voters)))
    cells, _ = count_unique(
        np.concatenate(
            [
                voted_rows << 32 | voted,
                rows << 32 | numbers % MAX_TERM_FEATURES + len(voters),
            ]
        )
    )
    return votes, cells >> 32, cells & 0xFFFFFFFF


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
    voters: Sequence[LabelingFunction],
    label_model: LabelModel,
    terms: TermSet,
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        votes, rows, features = _features(batch["text"], voters, terms)
        lists = to_list_array(
            features, lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        )
        yield pa.record_batch(
            {"present": lists, "toxic": _compute_posteriors(batch, votes, label_model)}
        )


def _indicator_vector(indices: str, size: int) -> Column:
    """A sparse vector of ones. No built-in makes one, but the JSON reader accepts its stored form."""
    ones = array_repeat(lit(1.0), F.size(indices))
    stored = struct(lit(0), lit(size), indices, ones).cast(
        VectorUDT.sqlType().simpleString()
    )
    return from_json(
        to_json(struct(stored.alias("vector"))), StructType().add("vector", VectorUDT())
    )["vector"]


def _fit_classifier(examples: DataFrame, n_features: int) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels: a set of features counts for both labels, weighted by their probabilities."""
    weighted = materialize(
        examples.groupBy("present")
        .agg(F.sum(1 - col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
        .select("present", posexplode(array("clean", "toxic")).alias("label", "weight"))
        .where("weight > 0")
        .select(
            _indicator_vector("present", n_features).alias("features"),
            "label",
            "weight",
        )
    )
    n_rows, total, toxic = weighted.agg(
        count("*"), F.sum("weight"), F.sum(col("weight") * col("label"))
    ).first()
    if not n_rows or not 0 < toxic < total:
        return np.zeros(n_features), (
            float(np.log((toxic + 0.01) / (total - toxic + 1)))
            if n_rows
            else np.log(0.01)
        )
    penalty = {
        "regParam": PENALTY / total,
        "elasticNetParam": L1_SHARE,
        "standardization": False,
    }
    learner = LogisticRegression(weightCol="weight", maxIter=60, tol=1e-4, **penalty)
    fitted = learner.fit(weighted.coalesce(n_rows // EXAMPLES_PER_TASK + 1))
    return fitted.coefficients.toArray(), fitted.intercept


def train(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabelingFunction] = DEFAULT_LABELING_FUNCTIONS,
    max_labels: int = 500_000,
    max_examples: int = 5_000_000,
) -> ToxicityModel:
    """Learn from the texts of the documents, and from those ``labels`` (``doc_id``, ``toxic``) that name one of them.

    At most ``max_labels`` labels are used, which bounds their broadcast. Votes and terms are counted in all
    documents, and the classifier is fitted on about ``max_examples`` of them at most. A null label or id labels
    nothing, and an id with several labels is toxic if any says so. Without documents, all scores are low.
    """
    if len(voters) + len(MINED_MIN_TERM_COUNTS) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELING_FUNCTIONS - len(MINED_MIN_TERM_COUNTS)} voters can be given; merge some."
        )
    rows = select_id_and_text(docs)
    if labels is None:
        rows = rows.withColumn("label", lit(None).cast("double"))
    else:
        known = labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int") > 0).cast("double").alias("label")
        )
        used = materialize(known.dropna().orderBy(xxhash64("doc_id")).limit(max_labels))
        rows = rows.join(broadcast(used), "doc_id", "left")
        voters = [
            *voters,
            *mine_labeling_functions(rows.where("label IS NOT NULL"), voters),
        ]
    label_model = _fit_label_model(rows, voters)
    supervision = {"voters": voters, "label_model": label_model}

    weighed = rows.mapInArrow(
        partial(_compute_term_stats, **supervision),
        "term STRING, docs BIGINT, toxic DOUBLE",
    )
    totals = materialize(
        weighed.groupBy("term").agg(
            F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")
        )
    )
    terms = build_term_set(
        _find_toxic_terms(totals).where(col("evidence") >= MIN_FEATURE_EVIDENCE)
    )

    sample = rows.where(
        pmod(xxhash64("doc_id", "text"), lit(max(docs.count(), 1))) < max_examples
    )
    to_examples = partial(_build_training_examples, terms=terms, **supervision)
    examples = sample.mapInArrow(to_examples, "present ARRAY<BIGINT>, toxic DOUBLE")
    n_features = len(voters) + min(len(terms), MAX_TERM_FEATURES)
    return ToxicityModel(
        voters, label_model, terms, *_fit_classifier(examples, n_features)
    )


def _score(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        _, rows, features = _features(batch["text"], model.voters, model.terms)
        logits = model.intercept + np.bincount(
            rows, model.weights.take(features), len(batch)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": np.exp(-np.logaddexp(0, -logits))}
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's ``doc_id`` and the probability ``score`` that it is toxic, from the text alone.

    Every input row gives one row, also with a null or repeated id. A null or empty text scores like any text that has
    none of the features, and texts of any length with the same features tie exactly. Nothing is shuffled.
    """
    return select_id_and_text(docs).mapInArrow(
        partial(_score, model=model), "doc_id BIGINT, score DOUBLE"
    )
