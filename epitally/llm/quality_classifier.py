"""Score text quality with a small neural network over pooled random-indexing word vectors.

Word vectors are learned unsupervised from all documents, and the network is trained on a bounded
sample of labelled ones. Both have a fixed size, and scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, broadcast, col, crc32, xxhash64

from epitally.llm.corpus import (
    Batches,
    select_keyed_texts,
    map_texts,
    read_corpus,
    stored,
)
from epitally.llm.network import Network
from epitally.llm.word_vectors import FEATURES, learn_word_vectors, pool_word_vectors
from epitally.llm.words import pack_binary, text_bytes

# One in every N texts is held out from training to calibrate the temperature.
_CALIBRATION_SHARE = 5


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a classifier. ``network`` is None if there were no training examples."""

    vectors: np.ndarray
    network: Network | None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is good.

        Empty or null texts are scored from a zero vector. Without a network, every score is 0.5.
        Texts are pooled without truncation. Null ids are preserved, duplicate rows are scored
        separately, other columns are ignored, and empty input produces no rows.
        """

        def score_partition(batches: Batches) -> Batches:
            for batch in batches:
                scores = np.full(len(batch), 0.5)
                if self.network:
                    scores = self.network.probabilities(
                        pool_word_vectors(batch["text"], self.vectors)
                    )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": scores.round(12)}
                )

        texts = select_keyed_texts(documents).drop("text_hash")
        return map_texts(texts, score_partition, "doc_id long, score double")


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    hidden_size: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``labels``, which has ``doc_id`` and ``quality`` (1 for good).

    Training uses at most ``max_examples`` distinct texts, sampled by a hash of their ids; each
    takes half a kilobyte on the machine that fits the network. Null labels and labels for unknown
    documents are ignored, and an id with conflicting labels counts as good.
    """
    vectors = learn_word_vectors(documents, seed)
    features, targets, hashes = _collect_training_examples(
        documents, labels, vectors, max_examples
    )
    if not len(targets):
        return QualityModel(vectors, None)
    holdout_mask = hashes % _CALIBRATION_SHARE == 0
    holdout_mask[0] = False
    network = Network.fit(
        features[~holdout_mask], targets[~holdout_mask], hidden_size, seed
    )
    return QualityModel(
        vectors, network.calibrated(features[holdout_mask], targets[holdout_mask])
    )


def _collect_training_examples(
    documents: DataFrame, labels: DataFrame, vectors: np.ndarray, limit: int
) -> tuple[np.ndarray, ...]:
    """Collect the sampled examples' features, labels and text hashes in deterministic order."""
    sampled = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(bool_or(col("quality") == 1).cast("int").alias("label"))
        .dropna()
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )

    def pool_partition(batches: Batches) -> Batches:
        for batch in batches:
            features = pool_word_vectors(batch["text"], vectors).ravel()
            packed_features = pack_binary(
                features, FEATURES * np.arange(len(batch) + 1)
            )
            yield batch.drop_columns("text").append_column("features", packed_features)

    labelled = (
        select_keyed_texts(documents).join(broadcast(sampled), "doc_id").drop("doc_id")
    )
    pooled = map_texts(
        labelled, pool_partition, "text_hash long, label int, features binary"
    )
    examples = stored(pooled.dropDuplicates(["text_hash", "label"]), "examples")
    # Reapply the limit, since duplicate ids can produce more examples than sampled ids.
    example_keys = (
        examples.select("text_hash", "label").orderBy("text_hash", "label").limit(limit)
    )
    table = examples.join(broadcast(example_keys), example_keys.columns).toArrow()
    table = table.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    features = text_bytes(table["features"].combine_chunks())[0].view(np.float32)
    return (
        features.reshape(-1, FEATURES),
        table["label"].to_numpy(),
        table["text_hash"].to_numpy(),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without the held-out labels, then score and classify each document at threshold 0.3."""
    documents = read_corpus(spark, data_dir)
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return (
        fit_quality_model(documents, train_labels)
        .score(documents)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (col("score") >= 0.3).cast("int").alias("predicted"),
        )
    )
